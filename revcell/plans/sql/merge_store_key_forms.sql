-- The store with plain row keys salted; all versions, the greatest value of each.
WITH cells AS (
  SELECT *, regexp_full_match(row_key, '861[0-9]{10}') AS plain, right(row_key, 4) || '_' || row_key AS salted FROM cell_store
)
SELECT CASE WHEN plain THEN salted ELSE row_key END AS row_key, family, qualifier, version,
       max(CASE WHEN plain AND qualifier = 'phonenum' AND value = row_key THEN salted ELSE value END) AS value
FROM cells GROUP BY ALL
