WITH months AS (
    SELECT DISTINCT transaction_id, date_trunc('month', transaction_date)::DATE AS month_start
    FROM payment_transactions
    WHERE transaction_date IS NOT NULL
), closing AS (
    SELECT months.*, v.transaction_id IS NOT NULL AS was_known, v.amount, v.currency,
        coalesce(date_trunc('month', v.transaction_date) = month_start, false) AS was_reported
    FROM months LEFT JOIN payment_transactions v ON v.transaction_id = months.transaction_id
        AND coalesce(timezone('UTC', v.ingestion_timestamp), '-infinity') < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY months.transaction_id, month_start ORDER BY v.ingestion_timestamp DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT closing.*, c.amount AS amount_now, c.currency AS currency_now,
        coalesce(date_trunc('month', c.transaction_date) = month_start, false) AS belongs
    FROM closing JOIN current_transactions c USING (transaction_id)
)
SELECT month_start, transaction_id,
    CASE
        WHEN belongs AND NOT was_known THEN 'late'
        WHEN belongs AND NOT was_reported THEN 'moved_in'
        WHEN was_reported AND NOT belongs THEN 'moved_out'
        WHEN belongs AND (amount IS DISTINCT FROM amount_now OR currency IS DISTINCT FROM currency_now)
            THEN 'corrected'
    END AS cause,
    if(was_reported, amount, NULL) AS reported_amount, if(was_reported, currency, NULL) AS reported_currency,
    if(belongs, amount_now, NULL) AS current_amount, if(belongs, currency_now, NULL) AS current_currency
FROM compared
WHERE cause IS NOT NULL
