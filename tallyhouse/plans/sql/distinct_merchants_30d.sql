SELECT transaction_id,
    CASE WHEN customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        THEN count(DISTINCT merchant_id) OVER frame
    END AS distinct_merchants_30d
FROM current_transactions
WINDOW frame AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING)
