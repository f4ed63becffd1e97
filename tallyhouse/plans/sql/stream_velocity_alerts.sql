SELECT *, count(*) OVER frame AS velocity_1h
FROM (SELECT DISTINCT transaction_id, customer_id, transaction_timestamp FROM payment_transactions)
WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW frame AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 1 HOUR PRECEDING)
QUALIFY velocity_1h >= 5
