WITH days AS (
    SELECT account_id, coalesce(timezone('UTC', last_account_update)::DATE, DATE '2024-01-01') AS day,
        struct_pack(customer_id, account_status, credit_limit, opening_date) AS tracked
    FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY last_account_update DESC NULLS LAST) = 1
), openings AS (
    FROM days QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY day)
)
SELECT account_id, tracked.*, day AS effective_from,
    lead(day, 1, DATE '9999-12-31') OVER in_order AS effective_to,
    lead(day) OVER in_order IS NULL AS current_flag
FROM openings
WINDOW in_order AS (PARTITION BY account_id ORDER BY day)
