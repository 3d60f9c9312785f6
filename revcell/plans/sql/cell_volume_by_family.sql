-- Size of the latest store per family.
WITH l AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM cell_store
  ) WHERE rn = 1
)
SELECT family, count(DISTINCT row_key) AS row_keys, count(*) AS cells, CAST(sum(strlen(value)) AS BIGINT) AS value_bytes,
       CAST(max(strlen(value)) AS INTEGER) AS max_cell_bytes, count(*) FILTER (WHERE strlen(value) > 20971520) AS over_limit
FROM l GROUP BY family
