SELECT transaction_id,
    if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL) AS date_key,
    strftime(timezone('UTC', transaction_timestamp), '%H:%M:00') AS time_key,
    c.customer_id, a.account_id, m.merchant_id, channel AS channel_name, payment_method,
    amount, is_recurring, ingestion_timestamp
FROM current_transactions t
LEFT JOIN current_customers c ON c.customer_id = t.customer_id
LEFT JOIN current_accounts a ON a.account_id = t.account_id
LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
