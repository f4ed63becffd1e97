WITH records AS (
    SELECT table_name, id,
        count(*) FILTER (coalesce(changed, '-infinity') <= deleted_at) AS versions_removed,
        count(*) - versions_removed AS versions_left
    FROM (SELECT DISTINCT * FROM all_versions) LEFT JOIN latest_deletions USING (table_name, id)
    GROUP BY table_name, id
), living AS (
    SELECT table_name, id FROM records WHERE versions_left > 0
)
SELECT r.table_name, r.id AS id_value, versions_removed, versions_left, versions_left > 0 AS in_warehouse,
    c.id::BIGINT AS customer_id, a.id::BIGINT AS account_id, m.id::BIGINT AS merchant_id
FROM records r
LEFT JOIN current_transactions t
    ON if(r.table_name = 'payment_transactions' AND versions_left > 0, r.id, NULL) = t.transaction_id::VARCHAR
LEFT JOIN living c ON c.table_name = 'customer_profiles' AND c.id = t.customer_id::VARCHAR
LEFT JOIN living a ON a.table_name = 'customer_accounts' AND a.id = t.account_id::VARCHAR
LEFT JOIN living m ON m.table_name = 'merchant_profiles' AND m.id = t.merchant_id::VARCHAR
