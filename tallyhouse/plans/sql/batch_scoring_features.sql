SELECT request_id, r.driver_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS as_of,
    conv_rate, acc_rate, avg_daily_trips,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM driver_requests r
LEFT JOIN feature_snapshot f ON f.driver_id = r.driver_id
    AND f.event_timestamp >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
