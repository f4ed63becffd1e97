SELECT *, (
    SELECT max(last_updated) FROM ip_intelligence WHERE last_updated <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
) AS target_max
FROM ip_intelligence
WHERE target_max IS NULL OR last_updated > target_max
