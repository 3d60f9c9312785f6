-- Stored values the registered schema versions cannot convert (integer fields; the registered
-- schemas have no record, map, enum, array or fixed fields, and strings, bytes and booleans always convert).
SELECT subject, CAST(version AS INTEGER) AS version, field, raw_value, count(*) AS rows FROM (
  SELECT 's_vid' AS subject, 1 AS version, 'qq' AS field, CAST(qq AS VARCHAR) AS raw_value FROM s_vid
  WHERE qq IS NOT NULL AND regexp_replace(CAST(qq AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(qq AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(qq AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_vid' AS subject, 1 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_vid
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_vid' AS subject, 2 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_vid
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_hardware' AS subject, 1 AS version, 'imei' AS field, CAST(imei AS VARCHAR) AS raw_value FROM s_hardware
  WHERE imei IS NOT NULL AND regexp_replace(CAST(imei AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(imei AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(imei AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_hardware' AS subject, 1 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_hardware
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_hardware' AS subject, 2 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_hardware
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_hardware' AS subject, 3 AS version, 'storage_gb' AS field, CAST(storage_gb AS VARCHAR) AS raw_value FROM s_hardware
  WHERE storage_gb IS NOT NULL AND regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT 's_hardware' AS subject, 3 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_hardware
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_profile' AS subject, 1 AS version, 'platenum' AS field, CAST(platenum AS VARCHAR) AS raw_value FROM s_profile
  WHERE platenum IS NOT NULL AND regexp_replace(CAST(platenum AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(platenum AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(platenum AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT 's_profile' AS subject, 1 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_profile
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_profile' AS subject, 2 AS version, 'age' AS field, CAST(age AS VARCHAR) AS raw_value FROM s_profile
  WHERE age IS NOT NULL AND regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT 's_profile' AS subject, 2 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_profile
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
  UNION ALL
  SELECT 's_passwd' AS subject, 1 AS version, 'time' AS field, CAST(time AS VARCHAR) AS raw_value FROM s_passwd
  WHERE time IS NOT NULL AND regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') NOT IN ('', 'null')
    AND NOT (regexp_full_match(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) IS NOT NULL)
) GROUP BY ALL
