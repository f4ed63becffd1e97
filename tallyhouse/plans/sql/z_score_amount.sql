SELECT transaction_id,
    CASE WHEN customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
            AND min(amount) OVER frame < max(amount) OVER frame
        THEN (amount - avg(amount) OVER frame) / stddev_samp(amount) OVER frame
    END AS z_score_amount
FROM current_transactions
WINDOW frame AS (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING)
