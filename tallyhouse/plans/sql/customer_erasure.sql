WITH erased AS (
    SELECT DISTINCT customer_id FROM erasure_requests WHERE customer_id IS NOT NULL
), theirs AS (
    SELECT DISTINCT transaction_id FROM payment_transactions SEMI JOIN erased USING (customer_id)
), versions (table_name, record_id, changed, deleted, cleared) AS (
    SELECT 'payment_transactions', transaction_id, ingestion_timestamp, 0,
        list_count([
            e.customer_id::VARCHAR, card_number_masked, customer_ip_address, customer_location_city,
            customer_location_state, customer_location_country, transaction_location_lat::VARCHAR,
            transaction_location_lon::VARCHAR, device_id, user_agent, session_id
        ])
    FROM payment_transactions t
    JOIN theirs USING (transaction_id)
    LEFT JOIN erased e ON e.customer_id = t.customer_id
    UNION ALL
    SELECT 'customer_profiles', customer_id, last_profile_update, 1, 0
    FROM customer_profiles SEMI JOIN erased USING (customer_id)
    UNION ALL
    SELECT 'customer_accounts', account_id, last_account_update, 0,
        len([
            id FOR id IN list_prepend(customer_id, coalesce(joint_customer_ids, [])) IF list_contains(ids, id)
        ])
    FROM customer_accounts, (SELECT list(customer_id) AS ids FROM erased)
), devices AS (
    SELECT row_number() OVER (ORDER BY device_id, user_agent NULLS FIRST) AS device_key,
        bool_and(transaction_id IN (FROM theirs)) AS is_unused
    FROM current_transactions
    WHERE device_id IS NOT NULL
    GROUP BY device_id, user_agent
), feature_times (view_name, transaction_id, event_time) AS (
    SELECT 'transaction_features', transaction_id, transaction_timestamp FROM payment_transactions
    UNION ALL SELECT 'fraud_labels', transaction_id, flagged_timestamp FROM fraud_labels
), losses (layer, table_name, record_id, deleted, cleared) AS (
    SELECT 'raw', * EXCLUDE (changed) FROM versions
    UNION ALL
    SELECT 'stage', * EXCLUDE (changed) FROM (SELECT DISTINCT * FROM versions)
    UNION ALL
    SELECT 'labels', 'fraud_labels', transaction_id, 0, 1
    FROM fraud_labels SEMI JOIN theirs USING (transaction_id)
    WHERE notes IS NOT NULL
    UNION ALL
    SELECT 'warehouse', 'dim_customer', customer_id, 1, 0
    FROM current_customers SEMI JOIN erased USING (customer_id)
    UNION ALL
    SELECT 'warehouse', 'dim_account', account_id, 0, 1
    FROM current_accounts SEMI JOIN erased USING (customer_id)
    UNION ALL
    SELECT 'warehouse', 'dim_device', device_key, 1, 0 FROM devices WHERE is_unused
    UNION ALL
    SELECT 'warehouse', 'fact_transactions', transaction_id, 0,
        list_count([
            e.customer_id::VARCHAR, device_id,
            customer_location_country || customer_location_state || customer_location_city
        ])
    FROM current_transactions t
    JOIN theirs USING (transaction_id)
    LEFT JOIN (FROM erased SEMI JOIN current_customers USING (customer_id)) e ON e.customer_id = t.customer_id
    UNION ALL
    SELECT DISTINCT 'online', view_name, transaction_id, 1, 0
    FROM feature_times SEMI JOIN theirs USING (transaction_id)
    WHERE event_time BETWEEN TIMESTAMPTZ '2025-03-03 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT layer, table_name, record_id,
    sum(deleted)::BIGINT AS rows_deleted, sum(cleared)::BIGINT AS values_cleared
FROM losses
WHERE deleted + cleared > 0
GROUP BY ALL
