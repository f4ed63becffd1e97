SELECT if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL) AS date_key,
    channel AS channel_name, isodow(date_key) >= 6 AS is_weekend,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM current_transactions
GROUP BY ALL
