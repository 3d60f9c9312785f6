-- Every s_hardware row as raw text cells.
SELECT * FROM (
  SELECT phonenum AS row_key, 's_hardware' AS family, 'phonenum' AS qualifier, CAST(phonenum AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'imei' AS qualifier, CAST(imei AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'imsi' AS qualifier, CAST(imsi AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'model' AS qualifier, CAST(model AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'os_version' AS qualifier, CAST(os_version AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'rooted' AS qualifier, CAST(rooted AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'storage_gb' AS qualifier, CAST(storage_gb AS VARCHAR) AS value FROM s_hardware
  UNION ALL SELECT phonenum AS row_key, 's_hardware' AS family, 'time' AS qualifier, CAST(time AS VARCHAR) AS value FROM s_hardware
) WHERE row_key IS NOT NULL AND value IS NOT NULL
