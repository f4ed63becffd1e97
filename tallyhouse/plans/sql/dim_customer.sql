SELECT customer_id, customer_since, kyc_status, customer_segment AS segment, income_bracket,
    employment_status, gender, year(date_of_birth) AS birth_year,
    DATE '2024-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS current_flag
FROM current_customers
