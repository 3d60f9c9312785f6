-- Canonical keys reached from several raw legacy keys.
WITH r AS (
  SELECT phonenum FROM legacy_profile UNION ALL SELECT phonenum FROM legacy_usernames
  UNION ALL SELECT phonenum FROM legacy_usernames2
), n AS (
  SELECT phonenum AS raw, count(*) AS rows FROM r WHERE phonenum IS NOT NULL GROUP BY 1
), t AS (
  SELECT raw, rows, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM n
), c AS (
  SELECT raw, rows, regexp_full_match(replace(t, '-', ''), '\p{Nd}+') AS numeric, CASE WHEN length(t) = 18 THEN replace(t, '-', '_')
                 WHEN length(t) = 13 AND starts_with(t, '861') THEN right(t, 4) || '_' || t
                 ELSE t END AS cand FROM t
)
SELECT cand AS canonical_key, CAST(count(*) AS INTEGER) AS n_raw, list_sort(list(raw)) AS raw_keys,
       CAST(sum(rows) AS BIGINT) AS rows
FROM c WHERE numeric AND length(cand) = 18 GROUP BY cand HAVING count(*) >= 2
