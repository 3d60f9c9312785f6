-- Legacy update times that are missing, at or before the epoch, or in the future.
WITH r AS (
  SELECT 'legacy_profile' AS "table", phonenum, updatetime FROM legacy_profile
  UNION ALL SELECT 'legacy_usernames' AS "table", phonenum, updatetime FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames2' AS "table", phonenum, updatetime FROM legacy_usernames2
), k AS (
  SELECT *, CASE WHEN updatetime IS NULL THEN 'null'
                 WHEN epoch_us(updatetime) = 0 THEN 'epoch'
                 WHEN epoch_us(updatetime) < 0 THEN 'before_epoch'
                 WHEN updatetime > TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 'future' END AS kind
  FROM r
)
SELECT "table", kind, count(*) AS rows, count(DISTINCT phonenum) AS keys,
       min(CAST(trunc(((epoch_us(updatetime) - ((epoch_us(updatetime) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT)) AS min_seconds, max(CAST(trunc(((epoch_us(updatetime) - ((epoch_us(updatetime) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT)) AS max_seconds
FROM k WHERE kind IS NOT NULL GROUP BY ALL
