-- Final state of the late-row alerts: rows observed before their day, per observed UTC day.
WITH r AS (
  SELECT 's_vid' AS "table", day, phonenum, time FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", day, phonenum, time FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", day, phonenum, time FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", day, phonenum, time FROM s_passwd
), l AS (
  SELECT * FROM r WHERE time IS NOT NULL AND time < CAST(epoch(strptime(day, '%Y%m%d')) AS BIGINT)
)
SELECT "table", day, strftime(make_timestamp(CAST(time AS BIGINT) * 1000000), '%Y%m%d') AS observed_day,
       count(*) AS rows, count(DISTINCT phonenum) AS keys
FROM l GROUP BY ALL
