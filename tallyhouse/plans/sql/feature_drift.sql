WITH winners AS (
    FROM feature_rows
    WHERE push_id IS NULL
    QUALIFY precedence = max(precedence) OVER (PARTITION BY driver_id, event_timestamp)
), readings AS (
    SELECT event_date, feature, if(isfinite(reading), reading, NULL) AS value
    FROM (
        SELECT timezone('UTC', event_timestamp)::DATE AS event_date,
            unnest(['conv_rate', 'acc_rate', 'avg_daily_trips']) AS feature,
            unnest([conv_rate::DOUBLE, acc_rate::DOUBLE, avg_daily_trips::DOUBLE]) AS reading
        FROM winners
    )
), binned AS (
    SELECT event_date, feature,
        if(value IS NULL, 10, least(9, floor(
            (value - min(value) OVER w) * 10 / nullif(max(value) OVER w - min(value) OVER w, 0)
        ))) AS own_bin
    FROM readings
    WINDOW w AS (PARTITION BY feature)
), shares AS (
    SELECT feature, event_date, count(*) AS row_count,
        (count(*) FILTER (bin = own_bin) + 0.5) / (count(*) + 5.5) AS today,
        (sum(count(*) FILTER (bin = own_bin)) OVER w + 0.5) / (sum(count(*)) OVER w + 5.5) AS usual
    FROM (SELECT *, unnest(range(11)) AS bin FROM binned)
    GROUP BY feature, event_date, bin
    WINDOW w AS (PARTITION BY feature, bin)
)
SELECT feature, event_date, row_count, sum((today - usual) * ln(today / usual)) AS stability_index
FROM shares
GROUP BY ALL
