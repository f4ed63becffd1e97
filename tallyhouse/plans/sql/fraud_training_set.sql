WITH features AS (
    SELECT observation_id, amount::DOUBLE AS amount, channel
    FROM fraud_observations JOIN payment_transactions USING (transaction_id)
    WHERE transaction_timestamp BETWEEN event_timestamp - INTERVAL 2160 HOUR AND event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY observation_id ORDER BY transaction_timestamp DESC, ingestion_timestamp DESC NULLS LAST
    ) = 1
), verdicts AS (
    SELECT observation_id, is_fraud
    FROM fraud_observations JOIN fraud_labels USING (transaction_id)
    WHERE flagged_timestamp BETWEEN event_timestamp - INTERVAL 2160 HOUR AND event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY observation_id ORDER BY flagged_timestamp DESC, is_fraud DESC NULLS LAST
    ) = 1
)
SELECT *
FROM fraud_observations LEFT JOIN features USING (observation_id) LEFT JOIN verdicts USING (observation_id)
