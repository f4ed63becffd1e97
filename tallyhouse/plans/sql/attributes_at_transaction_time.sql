SELECT transaction_id, kyc_status, customer_segment AS segment, account_status, credit_limit,
    is_high_risk_merchant AS high_risk_flag, merchant_reputation_score AS reputation_score, ip_risk_score
FROM current_transactions t
ASOF LEFT JOIN customer_profiles c ON c.customer_id = t.customer_id
    AND transaction_timestamp >= coalesce(last_profile_update, '-infinity')
ASOF LEFT JOIN customer_accounts a ON a.account_id = t.account_id
    AND transaction_timestamp >= coalesce(last_account_update, '-infinity')
ASOF LEFT JOIN merchant_profiles m ON m.merchant_id = t.merchant_id
    AND transaction_timestamp >= coalesce(last_merchant_update, '-infinity')
ASOF LEFT JOIN ip_intelligence ON ip_address = customer_ip_address
    AND transaction_timestamp >= coalesce(last_updated, '-infinity')
