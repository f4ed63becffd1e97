WITH factors AS (
    SELECT is_fraud,
        unnest(['channel', 'payment_method', 'kyc_status', 'is_high_risk_merchant', 'is_proxy', 'is_tor'])
            AS factor,
        unnest([
            channel, payment_method, kyc_status, is_high_risk_merchant::VARCHAR, is_proxy::VARCHAR, is_tor::VARCHAR
        ]) AS factor_value
    FROM current_transactions
    LEFT JOIN current_labels USING (transaction_id)
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN current_merchants USING (merchant_id)
    LEFT JOIN current_addresses ON ip_address = customer_ip_address
)
SELECT factor, factor_value, count(*) AS transaction_count,
    count(*) FILTER (is_fraud IN (0, 1)) AS labelled_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    fraud_count / nullif(labelled_count, 0) AS fraud_rate
FROM factors
GROUP BY factor, factor_value
