SELECT run_no::BIGINT AS run_no, driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips
FROM (
    VALUES (1, TIMESTAMPTZ '2025-06-28 00:00:00+00'), (2, TIMESTAMPTZ '2025-06-29 00:00:00+00'),
        (3, TIMESTAMPTZ '2025-07-01 00:00:00+00')
) runs (run_no, until)
JOIN feature_rows ON event_timestamp BETWEEN TIMESTAMPTZ '2025-06-27 00:00:00+00' AND until
WHERE push_id IS NULL
QUALIFY precedence = max(precedence) OVER (PARTITION BY run_no, driver_id)
