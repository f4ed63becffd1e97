SELECT *,
    CASE
        WHEN coalesce(last_account_update < TIMESTAMPTZ '2025-06-01 00:00:00+00', true) THEN 'kept'
        WHEN account_id IN (
            SELECT account_id FROM customer_accounts
            WHERE coalesce(last_account_update < TIMESTAMPTZ '2025-06-01 00:00:00+00', true)
        ) THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM current_accounts
