-- Every subject's latest schema as an ordered field list.
WITH r AS (
  SELECT DISTINCT subject, version, schema_id, schema_json FROM schema_registry s
  WHERE version = (SELECT max(version) FROM schema_registry x WHERE x.subject = s.subject)
), f AS (
  SELECT subject, version, schema_id, CAST(i AS INTEGER) AS position,
         json_extract_string(schema_json, '$.fields[' || i || '].name') AS field,
         CAST(json_extract(schema_json, '$.fields[' || i || '].type') AS VARCHAR) AS type
  FROM (SELECT *, unnest(range(CAST(json_array_length(schema_json, '$.fields') AS BIGINT))) AS i FROM r)
)
SELECT subject, version, schema_id, position, field, lower(trim(field)) AS "column", type,
       coalesce(starts_with(type, '[') AND list_contains(json_extract_string(type, '$[*]'), 'null'), false) AS nullable
FROM f
