SELECT transaction_id,
    CASE WHEN customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        THEN count(*) OVER frame
    END AS velocity_1h
FROM current_transactions
WINDOW frame AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 1 HOUR PRECEDING)
