SELECT transaction_id, CASE is_fraud WHEN 1 THEN true WHEN 0 THEN false END AS fraud_flag,
    if(fraud_type IS NULL, NULL, type_no) AS fraud_type_key, fraud_type
FROM current_transactions
LEFT JOIN (
    SELECT *, dense_rank() OVER (ORDER BY fraud_type NULLS FIRST) AS type_no FROM current_labels
) USING (transaction_id)
