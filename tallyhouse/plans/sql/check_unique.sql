SELECT table_name, id AS id_value, count(*) AS row_count, count(DISTINCT [changed]) AS version_count
FROM all_versions
GROUP BY ALL
HAVING count(*) > 1
