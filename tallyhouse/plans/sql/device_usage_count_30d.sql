SELECT transaction_id,
    CASE WHEN device_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        THEN count(*) OVER frame
    END AS device_usage_count_30d
FROM current_transactions
WINDOW frame AS (PARTITION BY device_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING)
