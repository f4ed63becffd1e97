SELECT row_number() OVER (ORDER BY channel NULLS FIRST) AS channel_key, channel AS channel_name
FROM (SELECT DISTINCT channel FROM current_transactions)
