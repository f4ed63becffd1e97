WITH rated AS (
    SELECT is_fraud, amount::DOUBLE AS amount, ip_risk_score, merchant_reputation_score
    FROM current_transactions t
    LEFT JOIN current_labels USING (transaction_id)
    ASOF LEFT JOIN merchant_profiles m ON m.merchant_id = t.merchant_id
        AND transaction_timestamp >= coalesce(last_merchant_update, '-infinity')
    ASOF LEFT JOIN ip_intelligence ON ip_address = customer_ip_address
        AND transaction_timestamp >= coalesce(last_updated, '-infinity')
), counted AS (
    SELECT DISTINCT signal, threshold,
        count(*) OVER riskier AS alert_count,
        count(*) FILTER (is_fraud = 1) OVER riskier AS fraud_count,
        count(*) FILTER (is_fraud = 0) OVER riskier AS genuine_count
    FROM rated UNPIVOT (threshold FOR signal IN (amount, ip_risk_score, merchant_reputation_score))
    WHERE NOT isnan(threshold)
    WINDOW riskier AS (
        PARTITION BY signal ORDER BY if(signal = 'merchant_reputation_score', threshold, -threshold)
    )
)
SELECT *,
    fraud_count / nullif(fraud_count + genuine_count, 0) AS alert_precision,
    fraud_count / nullif(max(fraud_count) OVER (PARTITION BY signal), 0) AS recall,
    genuine_count / nullif(max(genuine_count) OVER (PARTITION BY signal), 0) AS false_positive_rate
FROM counted
