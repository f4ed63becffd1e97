SELECT merchant_id, merchant_category_code AS category_code,
    merchant_registration_country AS registration_country, is_high_risk_merchant AS high_risk_flag,
    merchant_reputation_score AS reputation_score,
    DATE '2024-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS current_flag
FROM current_merchants
