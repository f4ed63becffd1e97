SELECT transaction_id,
    CASE WHEN customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        THEN sum(amount) OVER frame
    END::DECIMAL(28, 2) AS rolling_30d_spend
FROM current_transactions
WINDOW frame AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING)
