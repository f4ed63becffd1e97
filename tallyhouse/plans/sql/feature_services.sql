SELECT service, request_id, conv_rate,
    if(service = 'driver_activity_v1', NULL, acc_rate) AS acc_rate,
    if(service = 'driver_activity_v1', NULL, avg_daily_trips) AS avg_daily_trips,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM (
    SELECT *, unnest(['driver_activity_v1', 'driver_activity_v2', 'driver_activity_v3']) AS service
    FROM driver_requests
) r
LEFT JOIN feature_rows f ON f.driver_id = r.driver_id
    AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
    AND (push_id IS NULL OR service = 'driver_activity_v3' AND push_mode IN ('offline', 'online_and_offline'))
QUALIFY row_number() OVER (PARTITION BY service, request_id ORDER BY precedence DESC) = 1
