WITH ages AS (
    SELECT timezone('UTC', r.event_timestamp)::DATE AS request_date,
        r.driver_id IS NULL OR r.event_timestamp IS NULL AS invalid,
        (epoch_us(r.event_timestamp) - epoch_us(s.event_timestamp)) / 1e6 AS age
    FROM driver_requests r
    ASOF LEFT JOIN driver_stats s ON s.driver_id = r.driver_id AND r.event_timestamp >= s.event_timestamp
)
SELECT request_date, count(*) AS request_count,
    count(*) FILTER (age <= 86400) AS served_count,
    count(*) FILTER (age > 86400) AS expired_count,
    count(*) FILTER (age IS NULL AND NOT invalid) AS unseen_count,
    count(*) FILTER (invalid) AS invalid_count,
    avg(age) FILTER (age <= 86400) AS mean_age_seconds
FROM ages
GROUP BY request_date
