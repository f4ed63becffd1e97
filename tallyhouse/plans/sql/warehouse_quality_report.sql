WITH views (table_name, model, column_name) AS (
    VALUES ('payment_transactions', 'stg_transactions', 'transaction_id'),
        ('customer_profiles', 'stg_customers', 'customer_id'), ('customer_accounts', 'stg_accounts', 'account_id'),
        ('merchant_profiles', 'stg_merchants', 'merchant_id'), ('ip_intelligence', 'stg_ip_intel', 'ip_address')
), generated_keys (model, column_name) AS (
    VALUES ('dim_date', 'date_key'), ('dim_time', 'time_key'), ('dim_location', 'location_key'),
        ('dim_channel', 'channel_key'), ('dim_payment_method', 'payment_method_key'),
        ('fact_transactions', 'transaction_id')
), entities (model, id) AS (
    VALUES ('dim_customer', 'customer_id'), ('dim_account', 'account_id'), ('dim_merchant', 'merchant_id'),
        ('dim_ip', 'ip_address')
), fact_gaps AS (
    SELECT count(*) - count(*) FILTER (year(transaction_date) BETWEEN 2000 AND 2030) AS date_key,
        count(*) - count(transaction_timestamp) AS time_key,
        count(*) - count(c.customer_id) AS customer_id,
        count(*) - count(a.account_id) AS account_id,
        count(*) - count(m.merchant_id) AS merchant_id,
        count(*) - count(channel) AS channel_key,
        count(*) - count(customer_location_country || customer_location_state || customer_location_city)
            AS location_key,
        count(*) - count(payment_method) AS payment_method_key,
        count(*) - count(amount) AS amount,
        0::BIGINT AS ingestion_ts
    FROM current_transactions t
    LEFT JOIN current_customers c ON c.customer_id = t.customer_id
    LEFT JOIN current_accounts a ON a.account_id = t.account_id
    LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
), results (model, column_name, rule, failures) AS (
    SELECT model, column_name, 'unique', count(id)
        FROM views LEFT JOIN (SELECT table_name, id FROM all_versions GROUP BY ALL HAVING count(*) > 1)
            USING (table_name)
        GROUP BY ALL
    UNION ALL SELECT model, column_name, 'not_null', 0 FROM views
    UNION ALL SELECT 'stg_accounts', 'customer_id', 'not_null', count(*) - count(customer_id)
        FROM customer_accounts
    UNION ALL SELECT model, column_name, unnest(['unique', 'not_null']), 0 FROM generated_keys
    UNION ALL SELECT 'dim_channel', 'channel_name', 'unique', 0
    UNION ALL SELECT 'dim_channel', 'channel_name', 'not_null', sign(count(*) - count(channel))
        FROM current_transactions
    UNION ALL SELECT 'dim_payment_method', 'payment_method', 'unique', 0
    UNION ALL SELECT 'dim_payment_method', 'payment_method', 'not_null', sign(count(*) - count(payment_method))
        FROM current_transactions
    UNION ALL SELECT model, unnest([id, 'effective_from', 'effective_to', 'current_flag']), 'not_null', 0
        FROM entities
    UNION ALL SELECT 'fact_transactions', name, 'not_null', value FROM (UNPIVOT fact_gaps ON COLUMNS(*))
    UNION ALL SELECT 'fact_transactions', 'last_updated_ts', 'not_null', NULL
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS status
FROM results
