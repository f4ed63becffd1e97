-- The common table expressions that every statement in this folder may use.
WITH current_transactions AS (
    FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC NULLS LAST) = 1
), current_customers AS (
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_profile_update DESC NULLS LAST) = 1
), current_accounts AS (
    FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY last_account_update DESC NULLS LAST) = 1
), current_merchants AS (
    FROM merchant_profiles
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY last_merchant_update DESC NULLS LAST) = 1
), current_addresses AS (
    FROM ip_intelligence
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY last_updated DESC NULLS LAST) = 1
), current_labels AS (
    FROM fraud_labels
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY flagged_timestamp DESC NULLS LAST, is_fraud DESC NULLS LAST, fraud_type DESC NULLS LAST,
            investigation_status DESC NULLS LAST, resolved_timestamp DESC NULLS LAST,
            investigated_by DESC NULLS LAST, fraud_amount DESC NULLS LAST,
            recovery_amount DESC NULLS LAST, notes DESC NULLS LAST
    ) = 1
), transactions_at_cutover AS (
    FROM payment_transactions
    WHERE ingestion_timestamp IS NULL OR ingestion_timestamp < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC NULLS LAST) = 1
), all_versions (table_name, id, changed) AS (
    SELECT 'payment_transactions', transaction_id::VARCHAR, ingestion_timestamp FROM payment_transactions
    UNION ALL SELECT 'customer_profiles', customer_id::VARCHAR, last_profile_update FROM customer_profiles
    UNION ALL SELECT 'customer_accounts', account_id::VARCHAR, last_account_update FROM customer_accounts
    UNION ALL SELECT 'merchant_profiles', merchant_id::VARCHAR, last_merchant_update FROM merchant_profiles
    UNION ALL SELECT 'ip_intelligence', ip_address, last_updated FROM ip_intelligence
), latest_deletions (table_name, id, deleted_at) AS (
    SELECT table_name,
        CASE table_name
            WHEN 'payment_transactions' THEN transaction_id::VARCHAR
            WHEN 'customer_profiles' THEN customer_id::VARCHAR
            WHEN 'customer_accounts' THEN account_id::VARCHAR
            WHEN 'merchant_profiles' THEN merchant_id::VARCHAR
            WHEN 'ip_intelligence' THEN ip_address
        END,
        max(deleted_at)
    FROM deletion_markers
    GROUP BY 1, 2
), feature_rows AS (
    -- Stored and pushed statistics. Of any set of one entity's rows, the greatest precedence wins.
    SELECT *, row_number() OVER (
        ORDER BY event_timestamp, created NULLS FIRST, conv_rate NULLS FIRST, acc_rate NULLS FIRST,
            avg_daily_trips NULLS FIRST, push_id NULLS FIRST
    ) AS precedence
    FROM (FROM driver_stats UNION ALL BY NAME FROM driver_pushes)
), feature_snapshot AS (
    FROM feature_rows
    WHERE push_id IS NULL AND event_timestamp <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id)
)
