WITH fixes AS (
    SELECT transaction_id, customer_id, epoch_us(transaction_timestamp) AS micros,
        radians(transaction_location_lat) AS lat, radians(transaction_location_lon) AS lon
    FROM current_transactions
    WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        AND transaction_location_lat BETWEEN -90 AND 90 AND transaction_location_lon BETWEEN -180 AND 180
        AND NOT (transaction_location_lat = 0 AND transaction_location_lon = 0)
)
SELECT transaction_id, lag(transaction_id) OVER w AS previous_transaction_id, customer_id,
    2 * 6371 * asin(sqrt(least(1,
        sin((lat - lag(lat) OVER w) / 2) ** 2 + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ** 2
    ))) AS distance_km,
    (micros - lag(micros) OVER w) / 1e6 AS gap_seconds
FROM fixes
WINDOW w AS (PARTITION BY customer_id ORDER BY micros, transaction_id)
QUALIFY distance_km > 100 AND distance_km > gap_seconds * 900 / 3600
