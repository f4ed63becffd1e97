SELECT *
FROM current_transactions
JOIN (
    SELECT transaction_id, count(*) AS row_count, count(DISTINCT [ingestion_timestamp]) AS version_count,
        min(ingestion_timestamp) AS first_ingested
    FROM payment_transactions
    GROUP BY transaction_id
) USING (transaction_id)
