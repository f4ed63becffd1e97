SELECT request_id, driver_id, acc_rate,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM driver_requests LEFT JOIN feature_snapshot USING (driver_id)
