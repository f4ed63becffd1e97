WITH seen AS (
    SELECT *, 1 AS run FROM transactions_at_cutover UNION ALL SELECT *, 2 FROM current_transactions
), upserted (table_name, model) AS (
    VALUES ('customer_profiles', 'dim_customer'), ('customer_accounts', 'dim_account'),
        ('merchant_profiles', 'dim_merchant'), ('ip_intelligence', 'dim_ip'),
        ('payment_transactions', 'fact_transactions')
), sightings (model, member, run, replaces) AS (
    SELECT 'dim_channel', [channel], run, false FROM seen
    UNION ALL SELECT 'dim_payment_method', [payment_method], run, false FROM seen
    UNION ALL SELECT 'dim_device', [device_id, user_agent], run, false FROM seen WHERE device_id IS NOT NULL
    UNION ALL SELECT 'dim_location',
            [customer_location_country, customer_location_state, customer_location_city], run, false
        FROM seen WHERE customer_location_country IS NOT NULL
    UNION ALL SELECT model, [id], if(changed >= TIMESTAMPTZ '2025-06-01 00:00:00+00', 2, 1), true
        FROM all_versions JOIN upserted USING (table_name)
), members AS (
    SELECT model, member, min(run) AS first_run, bool_or(run = 2 AND replaces) AS renewed
    FROM sightings
    GROUP BY ALL
)
SELECT model, count(*) FILTER (first_run = 1) AS rows_before, count(*) FILTER (first_run = 2) AS rows_added,
    count(*) FILTER (first_run = 1 AND renewed) AS rows_replaced, count(*) AS rows_after
FROM members
GROUP BY model
