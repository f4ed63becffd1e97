WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS holders
    FROM (
        SELECT account_id, customer_id AS holder FROM current_accounts
        UNION SELECT account_id, unnest(joint_customer_ids) FROM current_accounts
    )
    WHERE holder IS NOT NULL
), spend AS (
    SELECT account_id, sum(amount) AS spent
    FROM current_transactions
    WHERE transaction_timestamp
        BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY account_id
)
SELECT holder AS customer_id, count(*) AS account_count, count(*) FILTER (holders > 1) AS shared_count,
    coalesce(sum(credit_limit), 0)::DECIMAL(28, 2) AS total_limit,
    coalesce(sum(account_balance), 0)::DECIMAL(28, 2) AS total_balance,
    coalesce(sum(spent), 0)::DECIMAL(28, 2) AS spend_30d,
    if(total_limit > 0, total_balance::DOUBLE / total_limit::DOUBLE, NULL) AS utilization
FROM holdings JOIN current_accounts USING (account_id) LEFT JOIN spend USING (account_id)
GROUP BY holder
