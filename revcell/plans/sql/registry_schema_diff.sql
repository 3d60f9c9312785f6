-- Fields added, removed or retyped between consecutive schema versions.
WITH r AS (
  SELECT DISTINCT subject, version, schema_id, schema_json FROM schema_registry
), f AS (
  SELECT subject, version, schema_id, CAST(i AS INTEGER) AS position,
         json_extract_string(schema_json, '$.fields[' || i || '].name') AS field,
         CAST(json_extract(schema_json, '$.fields[' || i || '].type') AS VARCHAR) AS type
  FROM (SELECT *, unnest(range(CAST(json_array_length(schema_json, '$.fields') AS BIGINT))) AS i FROM r)
), v AS (
  SELECT subject, version AS from_version, lead(version) OVER (PARTITION BY subject ORDER BY version) AS to_version
  FROM (SELECT DISTINCT subject, version FROM r)
), p AS (
  SELECT * FROM v WHERE to_version IS NOT NULL
), o AS (
  SELECT p.subject, p.from_version, p.to_version, f.field, f.type AS old_type
  FROM p JOIN f ON f.subject = p.subject AND f.version = p.from_version
), n AS (
  SELECT p.subject, p.from_version, p.to_version, f.field, f.type AS new_type
  FROM p JOIN f ON f.subject = p.subject AND f.version = p.to_version
), b AS (
  SELECT coalesce(o.subject, n.subject) AS subject, coalesce(o.from_version, n.from_version) AS from_version,
         coalesce(o.to_version, n.to_version) AS to_version, coalesce(o.field, n.field) AS field, old_type, new_type
  FROM o FULL OUTER JOIN n ON o.subject = n.subject AND o.from_version = n.from_version
    AND o.to_version = n.to_version AND o.field = n.field
)
SELECT subject, CAST(from_version AS INTEGER) AS from_version, CAST(to_version AS INTEGER) AS to_version, field,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type
FROM b WHERE old_type IS NULL OR new_type IS NULL OR old_type <> new_type
