-- Each entity's latest cells per family as one map.
WITH l AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM cell_store
  ) WHERE rn = 1
)
SELECT row_key, family, map_from_entries(list({'k': qualifier, 'v': value})) AS cells,
       CAST(count(*) AS INTEGER) AS n_cells, max(version) AS last_version
FROM l GROUP BY ALL
