SELECT date_trunc('month', timezone('UTC', transaction_timestamp))::DATE AS month_start,
    count(*) AS fraud_count,
    count(*) FILTER (first_flagged <= transaction_timestamp + INTERVAL 168 HOUR) / count(*) AS known_after_7d,
    count(*) FILTER (first_flagged <= transaction_timestamp + INTERVAL 720 HOUR) / count(*) AS known_after_30d,
    count(*) FILTER (first_flagged <= transaction_timestamp + INTERVAL 2160 HOUR) / count(*) AS known_after_90d
FROM current_transactions JOIN current_labels USING (transaction_id)
JOIN (
    SELECT transaction_id, min(flagged_timestamp) AS first_flagged FROM fraud_labels WHERE is_fraud = 1 GROUP BY ALL
) USING (transaction_id)
WHERE is_fraud = 1
GROUP BY month_start
