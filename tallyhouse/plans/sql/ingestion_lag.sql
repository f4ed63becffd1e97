WITH first_arrivals AS (
    SELECT timezone('UTC', transaction_timestamp)::DATE AS event_date,
        (epoch_us(ingestion_timestamp) - epoch_us(transaction_timestamp)) / 1e6 AS lag
    FROM payment_transactions
    WHERE ingestion_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) = 1
)
SELECT event_date, count(*) AS transaction_count,
    count(*) FILTER (lag < 0) AS early_count,
    count(*) FILTER (lag > 3600) AS over_hour_count,
    count(*) FILTER (lag > 86400) AS over_day_count,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM first_arrivals
WHERE event_date IS NOT NULL
GROUP BY event_date
