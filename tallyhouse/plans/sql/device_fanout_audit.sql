SELECT device_id, count(DISTINCT [user_agent]) AS agent_count, count(*) AS transaction_count,
    agent_count * transaction_count AS joined_rows,
    (coalesce(sum(amount), 0) * (agent_count - 1))::DECIMAL(38, 2) AS excess_amount
FROM current_transactions
WHERE device_id IS NOT NULL
GROUP BY device_id
HAVING agent_count > 1
