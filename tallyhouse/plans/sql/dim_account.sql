SELECT account_id, customer_id, account_status, credit_limit, opening_date,
    DATE '2024-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS current_flag
FROM current_accounts
