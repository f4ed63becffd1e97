SELECT row_number() OVER (ORDER BY device_id, user_agent NULLS FIRST) AS device_key, *
FROM (SELECT DISTINCT device_id, user_agent FROM current_transactions WHERE device_id IS NOT NULL)
