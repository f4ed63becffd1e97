SELECT request_id, driver_id, val_to_add, val_to_add_2, conv_rate,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2,
    'driver_activity_v1' AS service, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS logged_at,
    DATE '2025-07-01' AS log_date
FROM driver_requests LEFT JOIN feature_snapshot USING (driver_id)
