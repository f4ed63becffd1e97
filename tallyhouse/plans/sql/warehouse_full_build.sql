SELECT 'stg_transactions' AS model, 'view' AS kind, count(*) AS row_count FROM payment_transactions
UNION ALL SELECT 'stg_customers', 'view', count(*) FROM customer_profiles
UNION ALL SELECT 'stg_accounts', 'view', count(*) FROM customer_accounts
UNION ALL SELECT 'stg_merchants', 'view', count(*) FROM merchant_profiles
UNION ALL SELECT 'stg_ip_intel', 'view', count(*) FROM ip_intelligence
UNION ALL SELECT 'dim_date', 'table', DATE '2031-01-01' - DATE '2000-01-01'
UNION ALL SELECT 'dim_time', 'table', 24 * 60
UNION ALL SELECT 'dim_channel', 'table', count(DISTINCT [channel]) FROM current_transactions
UNION ALL SELECT 'dim_payment_method', 'table', count(DISTINCT [payment_method]) FROM current_transactions
UNION ALL SELECT 'dim_device', 'table', count(DISTINCT [device_id, user_agent])
    FROM current_transactions WHERE device_id IS NOT NULL
UNION ALL SELECT 'dim_location', 'table',
        count(DISTINCT [customer_location_country, customer_location_state, customer_location_city])
    FROM current_transactions WHERE customer_location_country IS NOT NULL
UNION ALL SELECT 'dim_customer', 'incremental', count(*) FROM current_customers
UNION ALL SELECT 'dim_account', 'incremental', count(*) FROM current_accounts
UNION ALL SELECT 'dim_merchant', 'incremental', count(*) FROM current_merchants
UNION ALL SELECT 'dim_ip', 'incremental', count(*) FROM current_addresses
UNION ALL SELECT 'fact_transactions', 'incremental', count(*) FROM current_transactions
