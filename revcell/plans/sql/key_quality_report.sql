-- Forms in which keys arrive, per source table.
WITH k AS (
  SELECT 's_vid' AS "table", phonenum FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", phonenum FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", phonenum FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", phonenum FROM s_passwd
  UNION ALL SELECT 'legacy_profile' AS "table", phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_usernames' AS "table", phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames2' AS "table", phonenum FROM legacy_usernames2
), c AS (
  SELECT "table", phonenum, regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM k
)
SELECT "table",
       CASE WHEN phonenum IS NULL THEN 'null'
            WHEN regexp_full_match(t, '861[0-9]{10}') THEN 'clean13'
            WHEN regexp_full_match(t, '[0-9]{4}_861[0-9]{10}') THEN 'salted_underscore'
            WHEN regexp_full_match(t, '[0-9]{4}-861[0-9]{10}') THEN 'salted_dash'
            WHEN regexp_full_match(t, '[0-9]+') THEN 'other_digits'
            ELSE 'other' END AS key_class,
       CASE WHEN phonenum IS NULL THEN NULL ELSE t <> phonenum END AS padded,
       count(*) AS rows, count(DISTINCT t) AS distinct_keys
FROM c GROUP BY ALL
