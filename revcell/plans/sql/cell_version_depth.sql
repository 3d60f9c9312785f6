-- Cells by number of stored versions, per family.
SELECT family, versions, count(*) AS cells FROM (
  SELECT row_key, family, qualifier, count(*) AS versions FROM cell_store GROUP BY ALL
) GROUP BY ALL
