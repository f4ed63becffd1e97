SELECT row_number() OVER (ORDER BY payment_method NULLS FIRST) AS payment_method_key, payment_method
FROM (SELECT DISTINCT payment_method FROM current_transactions)
