WITH gaps AS (
    SELECT *, transaction_timestamp > INTERVAL 30 MINUTE
        + lag(transaction_timestamp) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp) AS after_gap
    FROM (SELECT DISTINCT transaction_id, customer_id, transaction_timestamp FROM payment_transactions)
    WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp) AS number
    FROM gaps
)
SELECT customer_id, min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
    count(*) AS event_count
FROM numbered
GROUP BY customer_id, number
