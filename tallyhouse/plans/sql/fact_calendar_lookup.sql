SELECT transaction_id, date_key, day(date_key) AS day, strftime(date_key, '%U')::BIGINT AS week,
    month(date_key) AS month, quarter(date_key) AS quarter, year(date_key) AS year,
    dayofweek(date_key) + 1 AS day_of_week, isodow(date_key) >= 6 AS is_weekend,
    strftime(clock, '%H:%M:00') AS time_key, hour(clock) AS hour, minute(clock) AS minute,
    minute(clock) // 15 AS bucket_15min
FROM (
    SELECT transaction_id, timezone('UTC', transaction_timestamp) AS clock,
        if(year(transaction_date) BETWEEN 2000 AND 2030, transaction_date, NULL) AS date_key
    FROM current_transactions
)
