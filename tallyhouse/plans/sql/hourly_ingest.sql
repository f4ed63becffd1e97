WITH cursors AS (
    SELECT table_name,
        max(changed) FILTER (changed <= TIMESTAMPTZ '2025-06-01 00:00:00+00') AS first_cursor,
        max(changed) FILTER (changed <= TIMESTAMPTZ '2025-06-01 01:00:00+00') AS second_cursor
    FROM all_versions
    GROUP BY table_name
), runs (table_name, run_no, since, until) AS (
    SELECT table_name, 1, NULL, TIMESTAMPTZ '2025-06-01 00:00:00+00' FROM cursors
    UNION ALL SELECT table_name, 2, first_cursor, TIMESTAMPTZ '2025-06-01 01:00:00+00' FROM cursors
    UNION ALL SELECT table_name, 3, second_cursor, TIMESTAMPTZ 'infinity' FROM cursors
), counts AS (
    SELECT table_name, run_no::BIGINT AS run_no,
        count(*) FILTER (since IS NULL OR changed >= since) AS rows_landed,
        count(DISTINCT (id, changed)) AS stage_rows,
        max(changed) AS next_cursor
    FROM runs JOIN all_versions USING (table_name)
    WHERE changed IS NULL OR changed <= until
    GROUP BY ALL
)
SELECT table_name, run_no, rows_landed,
    stage_rows - lag(stage_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no) AS rows_staged,
    stage_rows, next_cursor
FROM counts
