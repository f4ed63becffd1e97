SELECT merchant_id, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (
        transaction_timestamp < first_fraud AND transaction_timestamp >= first_fraud - INTERVAL 720 HOUR
    ) AS victim_count,
    victim_count / customer_count AS victim_share
FROM (
    SELECT *, min(transaction_timestamp) FILTER (is_fraud = 1) OVER (PARTITION BY customer_id) AS first_fraud
    FROM current_transactions LEFT JOIN current_labels USING (transaction_id)
)
WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL
    AND transaction_type IN ('purchase', 'payment') AND processor_response_code = '00'
GROUP BY merchant_id
