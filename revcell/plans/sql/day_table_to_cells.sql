-- The newest day of s_hardware as text cells without type conversion.
WITH h AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_hardware
  WHERE day = (SELECT max(day) FROM s_hardware) AND phonenum IS NOT NULL AND regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
)
SELECT DISTINCT * FROM (
  SELECT k AS row_key, 's_hardware' AS family, 'phonenum' AS qualifier, k AS value FROM h
  UNION ALL
  SELECT k, 's_hardware', 'imei', CAST(imei AS VARCHAR) FROM h WHERE imei IS NOT NULL
  UNION ALL
  SELECT k, 's_hardware', 'imsi', CAST(imsi AS VARCHAR) FROM h WHERE imsi IS NOT NULL
  UNION ALL
  SELECT k, 's_hardware', 'model', CAST(model AS VARCHAR) FROM h WHERE model IS NOT NULL
  UNION ALL
  SELECT k, 's_hardware', 'os_version', CAST(os_version AS VARCHAR) FROM h WHERE os_version IS NOT NULL
  UNION ALL
  SELECT k, 's_hardware', 'rooted', CAST(rooted AS VARCHAR) FROM h WHERE rooted IS NOT NULL
  UNION ALL
  SELECT k, 's_hardware', 'storage_gb', CAST(storage_gb AS VARCHAR) FROM h WHERE storage_gb IS NOT NULL
  UNION ALL
  SELECT k, 's_hardware', 'time', CAST(time AS VARCHAR) FROM h WHERE time IS NOT NULL
)
