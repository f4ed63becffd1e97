WITH features AS (
    SELECT transaction_id, transaction_timestamp, amount::DOUBLE AS amount, channel
    FROM payment_transactions
    WHERE transaction_timestamp
        BETWEEN TIMESTAMPTZ '2025-03-03 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY transaction_timestamp DESC, ingestion_timestamp DESC NULLS LAST
    ) = 1
), verdicts AS (
    SELECT transaction_id, flagged_timestamp, is_fraud
    FROM fraud_labels
    WHERE transaction_id IS NOT NULL AND flagged_timestamp
        BETWEEN TIMESTAMPTZ '2025-03-03 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY flagged_timestamp DESC, is_fraud DESC NULLS LAST
    ) = 1
)
SELECT * FROM features FULL JOIN verdicts USING (transaction_id)
