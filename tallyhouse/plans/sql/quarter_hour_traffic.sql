SELECT isodow(if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL)) >= 6 AS is_weekend,
    hour(timezone('UTC', transaction_timestamp)) AS hour,
    minute(timezone('UTC', transaction_timestamp)) // 15 AS bucket_15min,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (processor_response_code <> '00') AS declined_count
FROM current_transactions
GROUP BY ALL
