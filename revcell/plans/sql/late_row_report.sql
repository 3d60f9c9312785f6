-- Rows observed before or after their day partition, per daily table and day.
WITH r AS (
  SELECT 's_vid' AS "table", day, time FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", day, time FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", day, time FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", day, time FROM s_passwd
), s AS (
  SELECT *, CAST(epoch(strptime(day, '%Y%m%d')) AS BIGINT) AS st FROM r
)
SELECT "table", day, count(*) AS rows,
       count(*) FILTER (WHERE time IS NULL) AS null_time,
       count(*) FILTER (WHERE time < st) AS late,
       count(*) FILTER (WHERE time >= st + 86400) AS future,
       count(*) FILTER (WHERE time >= st AND time < st + 86400) AS on_time,
       CAST(max(CASE WHEN time < st THEN ceil((st - time) / 86400.0) END) AS INTEGER) AS max_lag_days
FROM s GROUP BY ALL
