SELECT 3 - bit_count(grouping(month_start, segment, category_code))::BIGINT AS grain,
    month_start, segment, category_code,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT date_trunc('month', if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL))::DATE
            AS month_start,
        customer_segment AS segment, m.merchant_category_code AS category_code, c.customer_id, amount
    FROM current_transactions t
    LEFT JOIN current_customers c ON c.customer_id = t.customer_id
    LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
)
GROUP BY ROLLUP (month_start, segment, category_code)
HAVING count(*) > 0
