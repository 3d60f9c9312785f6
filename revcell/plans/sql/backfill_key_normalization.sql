-- Every distinct raw legacy key with its canonical salted form or rejection reason.
WITH r AS (
  SELECT DISTINCT phonenum AS raw_key FROM (
    SELECT phonenum FROM legacy_profile UNION ALL
    SELECT phonenum FROM legacy_usernames UNION ALL
    SELECT phonenum FROM legacy_usernames2
  ) WHERE phonenum IS NOT NULL
), t AS (
  SELECT raw_key, regexp_replace(raw_key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM r
), c AS (
  SELECT raw_key, regexp_full_match(replace(t, '-', ''), '\p{Nd}+') AS numeric,
         CASE WHEN length(t) = 18 THEN replace(t, '-', '_')
                 WHEN length(t) = 13 AND starts_with(t, '861') THEN right(t, 4) || '_' || t
                 ELSE t END AS cand
  FROM t
)
SELECT raw_key,
       CASE WHEN numeric AND length(cand) = 18 THEN cand END AS canonical_key,
       CASE WHEN NOT numeric THEN 'not_numeric' WHEN length(cand) <> 18 THEN 'bad_length' ELSE 'ok' END AS outcome
FROM c
