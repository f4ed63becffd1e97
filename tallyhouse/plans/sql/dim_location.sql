SELECT row_number() OVER (ORDER BY country_code, state NULLS FIRST, city NULLS FIRST) AS location_key, *
FROM (
    SELECT DISTINCT customer_location_country AS country_code, customer_location_state AS state,
        customer_location_city AS city
    FROM current_transactions
    WHERE customer_location_country IS NOT NULL
)
