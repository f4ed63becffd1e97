WITH gaps AS (
    SELECT transaction_id,
        coalesce(year(transaction_date) NOT BETWEEN 2000 AND 2030, true) AS date_key,
        transaction_timestamp IS NULL AS time_key,
        c.customer_id IS NULL AS customer_id,
        a.account_id IS NULL AS account_id,
        m.merchant_id IS NULL AS merchant_id,
        channel IS NULL AS channel_key,
        payment_method IS NULL AS payment_method_key,
        customer_location_country || customer_location_state || customer_location_city IS NULL AS location_key,
        amount IS NULL AS amount
    FROM current_transactions t
    LEFT JOIN current_customers c ON c.customer_id = t.customer_id
    LEFT JOIN current_accounts a ON a.account_id = t.account_id
    LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id
)
SELECT transaction_id, name AS column_name
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE transaction_id))
WHERE value
