-- The ten heaviest trimmed keys of each source table.
WITH r AS (
  SELECT 's_vid' AS "table", phonenum FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", phonenum FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", phonenum FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", phonenum FROM s_passwd
  UNION ALL SELECT 'legacy_profile' AS "table", phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_usernames' AS "table", phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames2' AS "table", phonenum FROM legacy_usernames2
), c AS (
  SELECT "table", regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phonenum, count(*) AS rows FROM r WHERE phonenum IS NOT NULL GROUP BY ALL
), t AS (
  SELECT "table", sum(rows) AS total FROM c GROUP BY 1
), k AS (
  SELECT c.*, row_number() OVER (PARTITION BY "table" ORDER BY rows DESC, phonenum ASC) AS rank FROM c
)
SELECT k."table", CAST(rank AS INTEGER) AS rank, phonenum, rows, CAST(rows AS DOUBLE) / total AS share
FROM k JOIN t ON k."table" = t."table" WHERE rank <= 10
