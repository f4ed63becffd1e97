WITH days AS (
    SELECT merchant_id, coalesce(timezone('UTC', last_merchant_update)::DATE, DATE '2024-01-01') AS day,
        struct_pack(
            category_code := merchant_category_code, registration_country := merchant_registration_country,
            high_risk_flag := is_high_risk_merchant, reputation_score := merchant_reputation_score
        ) AS tracked
    FROM merchant_profiles
    QUALIFY row_number() OVER (PARTITION BY merchant_id, day ORDER BY last_merchant_update DESC NULLS LAST) = 1
), openings AS (
    FROM days QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY merchant_id ORDER BY day)
)
SELECT merchant_id, tracked.*, day AS effective_from,
    lead(day, 1, DATE '9999-12-31') OVER in_order AS effective_to,
    lead(day) OVER in_order IS NULL AS current_flag
FROM openings
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY day)
