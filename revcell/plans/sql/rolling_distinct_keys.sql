-- Exact distinct keys of each daily table over the last 7 and 30 days.
WITH stored AS (
  SELECT 's_vid' AS "table", day, phonenum FROM s_vid UNION ALL SELECT 's_hardware', day, phonenum FROM s_hardware
  UNION ALL SELECT 's_profile', day, phonenum FROM s_profile UNION ALL SELECT 's_passwd', day, phonenum FROM s_passwd
), keys AS (
  SELECT DISTINCT "table", strptime(day, '%Y%m%d') AS date, regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM stored
), valid AS (
  SELECT * FROM keys WHERE regexp_full_match(replace(k, '_', ''), '\p{Nd}+')
), days AS (
  SELECT DISTINCT "table", day, window_days FROM stored, (VALUES (7), (30)) AS w(window_days)
)
SELECT d."table", d.day, d.window_days, CAST(count(DISTINCT v.k) AS DOUBLE) AS keys_estimate
FROM days AS d LEFT JOIN valid AS v ON v."table" = d."table"
  AND v.date BETWEEN strptime(d.day, '%Y%m%d') - to_days(d.window_days - 1) AND strptime(d.day, '%Y%m%d')
GROUP BY ALL
