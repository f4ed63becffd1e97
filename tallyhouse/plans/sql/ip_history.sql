WITH days AS (
    SELECT ip_address, coalesce(timezone('UTC', last_updated)::DATE, DATE '2024-01-01') AS day,
        struct_pack(is_proxy, is_tor, risk_score := ip_risk_score) AS tracked
    FROM ip_intelligence
    QUALIFY row_number() OVER (PARTITION BY ip_address, day ORDER BY last_updated DESC NULLS LAST) = 1
), openings AS (
    FROM days QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ip_address ORDER BY day)
)
SELECT ip_address, tracked.*, day AS effective_from,
    lead(day, 1, DATE '9999-12-31') OVER in_order AS effective_to,
    lead(day) OVER in_order IS NULL AS current_flag
FROM openings
WINDOW in_order AS (PARTITION BY ip_address ORDER BY day)
