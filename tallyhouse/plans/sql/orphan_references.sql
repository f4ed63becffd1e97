WITH pointers (relation, table_name, id) AS (
    SELECT 'transaction_ip', 'ip_intelligence', customer_ip_address FROM current_transactions
    UNION ALL SELECT 'transaction_customer', 'customer_profiles', customer_id FROM current_transactions
    UNION ALL SELECT 'transaction_account', 'customer_accounts', account_id FROM current_transactions
    UNION ALL SELECT 'transaction_merchant', 'merchant_profiles', merchant_id FROM current_transactions
    UNION ALL SELECT 'transaction_reference', 'payment_transactions', reference_transaction_id
        FROM current_transactions
    UNION ALL SELECT 'account_owner', 'customer_profiles', customer_id FROM current_accounts
    UNION ALL SELECT 'account_joint', 'customer_profiles', unnest(joint_customer_ids) FROM current_accounts
    UNION ALL SELECT 'label_transaction', 'payment_transactions', transaction_id FROM fraud_labels
)
SELECT relation, count(*) AS reference_count, count(*) - count(id) AS null_count,
    count(id) FILTER (known IS NULL) AS orphan_count,
    count(DISTINCT id) FILTER (known IS NULL) AS orphan_ids
FROM pointers
LEFT JOIN (SELECT DISTINCT table_name, id, true AS known FROM all_versions) USING (table_name, id)
GROUP BY relation
