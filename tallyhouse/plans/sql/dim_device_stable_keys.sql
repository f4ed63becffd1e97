SELECT row_number() OVER (ORDER BY min(load), device_id, user_agent NULLS FIRST) AS device_key,
    device_id, user_agent, min(load)::BIGINT AS load_no
FROM (
    SELECT device_id, user_agent, 1 AS load FROM transactions_at_cutover
    UNION ALL SELECT device_id, user_agent, 2 FROM current_transactions
)
WHERE device_id IS NOT NULL
GROUP BY device_id, user_agent
