SELECT DISTINCT transaction_id, ingestion_timestamp, flagged_timestamp, is_fraud, transaction_timestamp,
    amount, channel
FROM payment_transactions JOIN fraud_labels USING (transaction_id)
WHERE is_fraud IS NOT NULL
    AND flagged_timestamp BETWEEN transaction_timestamp AND transaction_timestamp + INTERVAL 2160 HOUR
