-- Jaccard overlap of the valid key sets of each pair of daily tables (exact).
WITH k AS (
  SELECT DISTINCT t, k FROM (
  SELECT 's_vid' AS t, regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM s_vid WHERE phonenum IS NOT NULL
  UNION ALL SELECT 's_hardware' AS t, regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM s_hardware WHERE phonenum IS NOT NULL
  UNION ALL SELECT 's_profile' AS t, regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM s_profile WHERE phonenum IS NOT NULL
  UNION ALL SELECT 's_passwd' AS t, regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k FROM s_passwd WHERE phonenum IS NOT NULL
  ) WHERE regexp_full_match(replace(k, '_', ''), '\p{Nd}+')
), tabs AS (
  SELECT DISTINCT t FROM k
), pairs AS (
  SELECT a.t AS left_table, b.t AS right_table FROM tabs a JOIN tabs b ON a.t < b.t
)
SELECT left_table, right_table,
       CAST((SELECT count(*) FROM k x JOIN k y ON x.k = y.k AND x.t = left_table AND y.t = right_table) AS DOUBLE)
       / (SELECT count(DISTINCT k) FROM k WHERE t IN (left_table, right_table)) AS jaccard_estimate
FROM pairs
