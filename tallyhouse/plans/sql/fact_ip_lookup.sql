SELECT transaction_id, ip_address, is_proxy, is_tor, ip_risk_score AS risk_score
FROM current_transactions LEFT JOIN current_addresses ON ip_address = customer_ip_address
