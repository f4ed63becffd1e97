SELECT *, DATE '2025-08-01' AS dt, max(ingestion_timestamp) OVER () AS next_cursor
FROM payment_transactions
WHERE ingestion_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
