SELECT transaction_id,
    if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL) AS date_key,
    c.customer_id, a.account_id, m.merchant_id, channel AS channel_name, payment_method, device_id,
    if(customer_location_country || customer_location_state IS NULL, NULL, customer_location_city) AS city,
    amount,
    if(ingestion_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00',
        TIMESTAMPTZ '2025-08-01 00:00:00+00', TIMESTAMPTZ '2025-06-01 00:00:00+00') AS ingestion_ts
FROM current_transactions t
LEFT JOIN current_customers c ON c.customer_id = t.customer_id
LEFT JOIN current_accounts a ON a.account_id = t.account_id
LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
