WITH days AS (
    SELECT customer_id, coalesce(timezone('UTC', last_profile_update)::DATE, DATE '2024-01-01') AS day,
        struct_pack(
            customer_since, kyc_status, segment := customer_segment, income_bracket, employment_status,
            gender, birth_year := year(date_of_birth)
        ) AS tracked
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY last_profile_update DESC NULLS LAST) = 1
), openings AS (
    FROM days QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, tracked.*, day AS effective_from,
    lead(day, 1, DATE '9999-12-31') OVER in_order AS effective_to,
    lead(day) OVER in_order IS NULL AS current_flag
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY day)
