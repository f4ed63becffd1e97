WITH materialized_rows AS (
    FROM feature_snapshot WHERE event_timestamp >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
), earlier AS (
    SELECT driver_id, event_timestamp AS feature_time_before, conv_rate AS conv_rate_before
    FROM materialized_rows
), later AS (
    FROM (FROM materialized_rows UNION ALL FROM feature_rows WHERE push_mode IN ('online', 'online_and_offline'))
    QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id)
)
SELECT request_id, driver_id, feature_time_before, conv_rate_before,
    later.event_timestamp AS feature_time, conv_rate, acc_rate, avg_daily_trips,
    conv_rate::DOUBLE + val_to_add AS conv_rate_plus_val1,
    conv_rate::DOUBLE + val_to_add_2 AS conv_rate_plus_val2
FROM driver_requests LEFT JOIN earlier USING (driver_id) LEFT JOIN later USING (driver_id)
