SELECT DISTINCT merchant_id, transaction_date,
    count(*) OVER (PARTITION BY merchant_id, transaction_date) AS transaction_count,
    count(DISTINCT customer_id) OVER (
        PARTITION BY merchant_id ORDER BY transaction_date RANGE INTERVAL 29 DAY PRECEDING
    ) AS customers_30d
FROM current_transactions
WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
