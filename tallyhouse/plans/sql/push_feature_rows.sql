SELECT 'offline' AS store, driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips
FROM feature_rows
WHERE push_id IS NULL OR push_mode IN ('offline', 'online_and_offline')
UNION ALL
SELECT 'online', driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips
FROM (FROM feature_snapshot UNION ALL FROM feature_rows WHERE push_mode IN ('online', 'online_and_offline'))
QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id)
