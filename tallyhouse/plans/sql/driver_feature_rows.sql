SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips
FROM feature_rows
WHERE push_id IS NULL
QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id, event_timestamp)
