SELECT transaction_id, lag(transaction_id) OVER w AS previous_transaction_id, account_id, merchant_id, amount,
    (epoch_us(transaction_timestamp) - lag(epoch_us(transaction_timestamp)) OVER w) / 1e6 AS gap_seconds
FROM current_transactions
WHERE transaction_type = 'purchase' AND processor_response_code = '00' AND amount > 0
    AND account_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY account_id, merchant_id, amount, currency ORDER BY transaction_timestamp, transaction_id)
QUALIFY gap_seconds <= 60
