SELECT transaction_id, device_id, transaction_timestamp,
    count(DISTINCT card_number_masked) OVER frame AS cards_1h,
    count(*) FILTER (processor_response_code <> '00') OVER frame AS declines_1h,
    count(*) OVER frame AS attempts_1h
FROM current_transactions
WHERE device_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW frame AS (PARTITION BY device_id ORDER BY transaction_timestamp RANGE INTERVAL 1 HOUR PRECEDING)
QUALIFY cards_1h >= 3 OR declines_1h >= 3
