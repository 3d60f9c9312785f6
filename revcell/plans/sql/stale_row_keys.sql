-- Entities untouched in the 60 days before the newest load.
SELECT row_key, family, max(version) AS last_version, count(DISTINCT qualifier) AS cells
FROM cell_store GROUP BY ALL
HAVING max(version) < (SELECT max(version) FROM cell_store) - CAST(60 AS BIGINT) * 86400000
