WITH latecomers AS (
    SELECT table_name, id
    FROM all_versions
    GROUP BY ALL
    HAVING bool_and(coalesce(changed >= TIMESTAMPTZ '2025-06-01 00:00:00+00', false))
), keys (transaction_id, table_name, column_name, resolved_id) AS (
    SELECT transaction_id, 'customer_profiles', 'customer_id', customer_id FROM transactions_at_cutover
    UNION ALL SELECT transaction_id, 'customer_accounts', 'account_id', account_id FROM transactions_at_cutover
    UNION ALL SELECT transaction_id, 'merchant_profiles', 'merchant_id', merchant_id FROM transactions_at_cutover
)
SELECT transaction_id, column_name, resolved_id
FROM keys k JOIN latecomers l ON l.table_name = k.table_name AND l.id = k.resolved_id::VARCHAR
