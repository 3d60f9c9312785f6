-- The newest day of s_profile typed by its latest schema.
WITH r AS (
  SELECT DISTINCT phonenum, idcard, bankcard, platenum, name, age, time
  FROM s_profile WHERE day = (SELECT max(day) FROM s_profile) AND phonenum IS NOT NULL
)
SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phonenum,
       regexp_replace(CAST(idcard AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "idcard",
       regexp_replace(CAST(bankcard AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "bankcard",
       regexp_replace(CAST(platenum AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "platenum",
       regexp_replace(CAST(name AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "Name",
       CASE WHEN regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS "age",
       CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS "time"
FROM r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
