WITH states AS (
    SELECT *, 'old' AS state FROM transactions_at_cutover UNION ALL SELECT *, 'new' FROM current_transactions
), measured AS (
    SELECT state, transaction_id, customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL AS framed,
        if(framed, sum(amount) OVER month_frame, NULL)::DECIMAL(28, 2) AS spend,
        if(framed, count(*) OVER hour_frame, NULL) AS velocity
    FROM states
    WINDOW
        month_frame AS (PARTITION BY state, customer_id ORDER BY transaction_timestamp RANGE INTERVAL 720 HOUR PRECEDING),
        hour_frame AS (PARTITION BY state, customer_id ORDER BY transaction_timestamp RANGE INTERVAL 1 HOUR PRECEDING)
)
SELECT transaction_id, if(o.state IS NULL, 'inserted', 'updated') AS outcome,
    o.spend AS old_spend, n.spend AS rolling_30d_spend, o.velocity AS old_velocity, n.velocity AS velocity_1h
FROM (FROM measured WHERE state = 'new') n
LEFT JOIN (FROM measured WHERE state = 'old') o USING (transaction_id)
WHERE o.state IS NULL OR o.spend IS DISTINCT FROM n.spend OR o.velocity IS DISTINCT FROM n.velocity
