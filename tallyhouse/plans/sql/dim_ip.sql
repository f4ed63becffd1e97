SELECT ip_address, is_proxy, is_tor, ip_risk_score AS risk_score,
    DATE '2024-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, true AS current_flag
FROM current_addresses
