-- Every value held on the numbers that end in 00, whatever the form of their keys.
WITH held AS (
  SELECT phonenum AS key, 's_vid' AS source, field, value FROM (UNPIVOT s_vid ON COLUMNS(* EXCLUDE (phonenum, day, time)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 's_hardware' AS source, field, value FROM (UNPIVOT s_hardware ON COLUMNS(* EXCLUDE (phonenum, day, time)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 's_profile' AS source, field, value FROM (UNPIVOT s_profile ON COLUMNS(* EXCLUDE (phonenum, day, time)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 's_passwd' AS source, field, value FROM (UNPIVOT s_passwd ON COLUMNS(* EXCLUDE (phonenum, day, time)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 'legacy_profile' AS source, field, value FROM (UNPIVOT legacy_profile ON COLUMNS(* EXCLUDE (phonenum, updatetime)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 'legacy_usernames' AS source, field, value FROM (UNPIVOT legacy_usernames ON COLUMNS(* EXCLUDE (phonenum, updatetime)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 'legacy_usernames2' AS source, field, value FROM (UNPIVOT legacy_usernames2 ON COLUMNS(* EXCLUDE (phonenum, updatetime)) INTO NAME field VALUE value)
  UNION ALL
  SELECT phonenum AS key, 'subscriber_records' AS source, field, value FROM (UNPIVOT subscriber_records ON COLUMNS(* EXCLUDE (phonenum)) INTO NAME field VALUE value)
  UNION ALL
  SELECT row_key, 'cell_store', family || '.' || qualifier, value FROM cell_store WHERE value IS NOT NULL
), digits AS (
  SELECT *, regexp_replace(translate(key, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g') AS d FROM held
), numbered AS (
  SELECT CASE WHEN length(d) = 13 THEN d WHEN length(d) = 17 AND left(d, 4) = right(d, 4) THEN right(d, 13)
              WHEN length(d) = 11 THEN '86' || d END AS number, source, field, value FROM digits
)
SELECT number, source, field, value, count(*) AS rows FROM numbered WHERE number LIKE '%00' GROUP BY ALL
