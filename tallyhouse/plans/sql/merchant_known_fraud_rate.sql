WITH first_verdicts AS (
    SELECT transaction_id, merchant_id, flagged_timestamp, is_fraud
    FROM fraud_labels JOIN current_transactions USING (transaction_id)
    WHERE is_fraud IN (0, 1) AND flagged_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY flagged_timestamp, is_fraud DESC) = 1
), tallies AS (
    SELECT t.transaction_id, count(is_fraud) AS known_verdicts, count(*) FILTER (is_fraud = 1) AS known_frauds
    FROM current_transactions t
    LEFT JOIN first_verdicts v ON v.merchant_id = t.merchant_id AND v.transaction_id <> t.transaction_id
        AND flagged_timestamp >= transaction_timestamp - INTERVAL 2160 HOUR
        AND flagged_timestamp < transaction_timestamp
    WHERE t.merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    GROUP BY t.transaction_id
)
SELECT transaction_id, known_verdicts, known_frauds, known_frauds / nullif(known_verdicts, 0) AS fraud_rate
FROM current_transactions LEFT JOIN tallies USING (transaction_id)
