-- Daily rows the daily jobs reject, with the reason.
WITH r AS (
  SELECT 's_vid' AS "table", day, phonenum, time FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", day, phonenum, time FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", day, phonenum, time FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", day, phonenum, time FROM s_passwd
), c AS (
  SELECT *, CASE WHEN phonenum IS NULL THEN 'null_key'
                 WHEN NOT regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+') THEN 'not_numeric' END AS reason
  FROM r
)
SELECT "table", day, phonenum, reason, time FROM c WHERE reason IS NOT NULL
