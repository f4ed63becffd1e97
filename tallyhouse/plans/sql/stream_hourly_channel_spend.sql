SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_timestamp))) AS hour_start, channel,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM current_transactions
WHERE transaction_timestamp IS NOT NULL
GROUP BY ALL
