WITH online AS (
    SELECT driver_id, event_timestamp AS online_time, (conv_rate, acc_rate, avg_daily_trips) AS served
    FROM (FROM feature_snapshot UNION ALL FROM feature_rows WHERE push_mode IN ('online', 'online_and_offline'))
    QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id)
), offline AS (
    SELECT driver_id, event_timestamp AS offline_time, (conv_rate, acc_rate, avg_daily_trips) AS recorded
    FROM feature_rows
    WHERE push_id IS NULL OR push_mode IN ('offline', 'online_and_offline')
    QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id)
)
SELECT driver_id, online_time, offline_time,
    CASE
        WHEN online_time IS NULL THEN 'missing_online'
        WHEN offline_time IS NULL THEN 'missing_offline'
        WHEN online_time < offline_time THEN 'online_behind'
        WHEN online_time > offline_time THEN 'online_ahead'
        WHEN served IS DISTINCT FROM recorded THEN 'values_differ'
        ELSE 'equal'
    END AS status
FROM online FULL JOIN offline USING (driver_id)
