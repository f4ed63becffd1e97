WITH days AS (
    SELECT account_id, unnest(range(DATE '2024-01-01', DATE '2025-08-01', INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT account_id FROM customer_accounts)
), months AS (
    SELECT days.account_id, date_trunc('month', day)::DATE AS month_start,
        last(customer_id ORDER BY day) AS customer_id,
        last(account_status ORDER BY day) AS account_status,
        last(credit_limit ORDER BY day) AS credit_limit,
        last(account_balance ORDER BY day) AS closing_balance,
        count(*) AS days_known,
        count(*) FILTER (account_balance > a.credit_limit) AS days_over_limit,
        avg(account_balance)::DOUBLE AS mean_daily_balance
    FROM days ASOF JOIN customer_accounts a ON a.account_id = days.account_id
        AND day + INTERVAL 1 DAY > coalesce(timezone('UTC', last_account_update), '-infinity')
    GROUP BY days.account_id, month_start
)
SELECT months.*,
    count(*) FILTER (transaction_date >= month_start) AS transaction_count,
    max(transaction_date) AS last_activity_date
FROM months LEFT JOIN current_transactions t
    ON t.account_id = months.account_id AND transaction_date <= last_day(month_start)
GROUP BY ALL
