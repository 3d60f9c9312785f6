-- Numbers stored under both their plain and salted keys.
WITH k AS (
  SELECT row_key, count(*) AS n, list(DISTINCT family) AS fams FROM cell_store GROUP BY row_key
), p AS (
  SELECT row_key AS number, n AS cells_plain, fams AS fp FROM k WHERE regexp_full_match(row_key, '861[0-9]{10}')
), s AS (
  SELECT row_key AS salted_key, n AS cells_salted, fams AS fs FROM k WHERE regexp_full_match(row_key, '[0-9]{4}_861[0-9]{10}')
)
SELECT number, salted_key, cells_plain, cells_salted, list_sort(list_distinct(list_concat(fp, fs))) AS families
FROM p JOIN s ON s.salted_key = right(number, 4) || '_' || number
