SELECT r.*, conv_rate, acc_rate, avg_daily_trips,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM driver_requests r
LEFT JOIN feature_rows f ON f.driver_id = r.driver_id AND push_id IS NULL
    AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY precedence DESC) = 1
