SELECT transaction_id,
    CASE WHEN has_customer AND min(amount) OVER customer_month < max(amount) OVER customer_month
        THEN (amount - avg(amount) OVER customer_month) / stddev_samp(amount) OVER customer_month
    END AS z_score_amount,
    if(has_customer, sum(amount) OVER customer_month, NULL)::DECIMAL(28, 2) AS rolling_30d_spend,
    if(has_customer, count(*) OVER customer_hour, NULL) AS velocity_1h,
    if(has_device, count(*) OVER device_month, NULL) AS device_usage_count_30d,
    if(has_customer, count(DISTINCT merchant_id) OVER customer_month, NULL) AS distinct_merchants_30d
FROM (
    SELECT *, customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL AS has_customer,
        device_id IS NOT NULL AND transaction_timestamp IS NOT NULL AS has_device
    FROM current_transactions
)
WINDOW
    customer_month AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING),
    customer_hour AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 1 HOUR PRECEDING),
    device_month AS (PARTITION BY device_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING)
