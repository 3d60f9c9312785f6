-- The store as it stood 30 days before its newest load.
SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM (SELECT * FROM cell_store WHERE version <= (SELECT max(version) FROM cell_store) - CAST(30 AS BIGINT) * 86400000)
  ) WHERE rn = 1
