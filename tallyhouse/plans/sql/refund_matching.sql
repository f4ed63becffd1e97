WITH returned AS (
    SELECT reference_transaction_id AS original_id,
        count(*) FILTER (transaction_type = 'refund') AS refund_count,
        count(*) FILTER (transaction_type = 'chargeback') AS chargeback_count,
        coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS returned_amount
    FROM current_transactions
    WHERE transaction_type IN ('refund', 'chargeback') AND reference_transaction_id <> transaction_id
    GROUP BY original_id
)
SELECT original_id, amount AS original_amount, refund_count, chargeback_count, returned_amount,
    CASE
        WHEN transaction_id IS NULL THEN 'missing'
        WHEN amount IS NULL THEN 'unknown'
        WHEN returned_amount < abs(amount) THEN 'partial'
        WHEN returned_amount = abs(amount) THEN 'full'
        ELSE 'excess'
    END AS status
FROM returned LEFT JOIN current_transactions ON transaction_id = original_id
