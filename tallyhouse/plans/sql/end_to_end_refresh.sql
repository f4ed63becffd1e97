SELECT date_trunc('month', if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL))::DATE
        AS month_start,
    customer_segment AS segment,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (c.customer_id IS NULL OR a.account_id IS NULL OR m.merchant_id IS NULL) AS unmatched_count
FROM current_transactions t
LEFT JOIN current_customers c ON c.customer_id = t.customer_id
LEFT JOIN current_accounts a ON a.account_id = t.account_id
LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
LEFT JOIN current_labels USING (transaction_id)
GROUP BY ALL
