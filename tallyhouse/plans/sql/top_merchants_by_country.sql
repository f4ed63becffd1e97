SELECT merchant_registration_country AS registration_country,
    row_number() OVER (PARTITION BY registration_country ORDER BY sum(amount) DESC, merchant_id) AS merchant_rank,
    merchant_id, m.merchant_name,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT customer_id) AS customer_count
FROM current_transactions JOIN current_merchants m USING (merchant_id)
WHERE amount IS NOT NULL
GROUP BY merchant_registration_country, merchant_id, m.merchant_name
QUALIFY merchant_rank <= 10
