WITH cases AS (
    SELECT *, (epoch_us(flagged_timestamp) - epoch_us(transaction_timestamp)) / 3.6e9 AS to_flag,
        (epoch_us(resolved_timestamp) - epoch_us(flagged_timestamp)) / 3.6e9 AS to_resolve
    FROM current_labels LEFT JOIN current_transactions USING (transaction_id)
    WHERE is_fraud = 1
)
SELECT date_trunc('month', timezone('UTC', flagged_timestamp))::DATE AS month_start, fraud_type,
    count(*) AS case_count, count(*) - count(resolved_timestamp) AS open_count,
    coalesce(sum(fraud_amount), 0)::DECIMAL(28, 2) AS fraud_total,
    coalesce(sum(recovery_amount), 0)::DECIMAL(28, 2) AS recovered_total,
    (fraud_total - recovered_total)::DECIMAL(28, 2) AS net_loss,
    avg(to_flag) FILTER (to_flag >= 0) AS mean_hours_to_flag,
    avg(to_resolve) FILTER (to_resolve >= 0) AS mean_hours_to_resolve
FROM cases
GROUP BY month_start, fraud_type
