WITH ranked AS (
    SELECT *,
        dense_rank() OVER (ORDER BY channel NULLS FIRST) AS channel_no,
        dense_rank() OVER (ORDER BY payment_method NULLS FIRST) AS method_no,
        dense_rank() OVER (ORDER BY device_id NULLS LAST, user_agent NULLS FIRST) AS device_no,
        dense_rank() OVER (
            ORDER BY customer_location_country NULLS LAST, customer_location_state NULLS FIRST,
                customer_location_city NULLS FIRST
        ) AS location_no
    FROM current_transactions
)
SELECT transaction_id,
    if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL) AS date_key,
    strftime(timezone('UTC', transaction_timestamp), '%H:%M:00') AS time_key,
    c.customer_id, a.account_id, m.merchant_id,
    if(channel IS NULL, NULL, channel_no) AS channel_key,
    if(customer_location_country || customer_location_state || customer_location_city IS NULL,
        NULL, location_no) AS location_key,
    if(device_id IS NULL, NULL, device_no) AS device_key,
    if(payment_method IS NULL, NULL, method_no) AS payment_method_key,
    amount, is_recurring,
    NULL::DOUBLE AS fraud_score, NULL::DOUBLE AS anomaly_score, NULL::DOUBLE AS z_score_amount,
    NULL::DECIMAL(28, 2) AS rolling_30d_spend, NULL::BIGINT AS velocity_1h,
    NULL::BIGINT AS device_usage_count_30d, NULL::BIGINT AS distinct_merchants_30d,
    TIMESTAMPTZ '2025-08-01 00:00:00+00' AS ingestion_ts
FROM ranked t
LEFT JOIN current_customers c ON c.customer_id = t.customer_id
LEFT JOIN current_accounts a ON a.account_id = t.account_id
LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
