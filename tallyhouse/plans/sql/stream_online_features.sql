SELECT request_id, driver_id, f.event_timestamp AS feature_time, conv_rate, acc_rate, avg_daily_trips,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM driver_requests LEFT JOIN feature_snapshot f USING (driver_id)
