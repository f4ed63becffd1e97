SELECT name AS column_name, value AS id_value, count(*) AS row_estimate,
    (SELECT count(*) FROM payment_transactions) AS total_rows
FROM (
    UNPIVOT (
        SELECT merchant_id::VARCHAR AS merchant_id, customer_id::VARCHAR AS customer_id, device_id,
            customer_ip_address
        FROM payment_transactions
    ) ON COLUMNS(*)
)
GROUP BY name, value
HAVING count(*) * 200 >= (SELECT count(*) FROM payment_transactions)
