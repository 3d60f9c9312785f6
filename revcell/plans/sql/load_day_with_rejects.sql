-- The newest day through each table's first schema; values that do not fit are rejected.
WITH newest AS (
  SELECT max(day) AS d FROM (SELECT day FROM s_vid UNION ALL SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_passwd)
), stored AS (
  SELECT phonenum, 's_vid' AS family, 'phonenum' AS qualifier, 'key' AS kind, CAST(phonenum AS VARCHAR) AS v FROM s_vid, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_vid' AS family, 'wx' AS qualifier, 'text' AS kind, CAST(wx AS VARCHAR) AS v FROM s_vid, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_vid' AS family, 'qq' AS qualifier, 'long' AS kind, CAST(qq AS VARCHAR) AS v FROM s_vid, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_vid' AS family, 'taobao' AS qualifier, 'text' AS kind, CAST(taobao AS VARCHAR) AS v FROM s_vid, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_vid' AS family, 'weibo' AS qualifier, 'text' AS kind, CAST(weibo AS VARCHAR) AS v FROM s_vid, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_vid' AS family, 'time' AS qualifier, 'long' AS kind, CAST(time AS VARCHAR) AS v FROM s_vid, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_hardware' AS family, 'phonenum' AS qualifier, 'key' AS kind, CAST(phonenum AS VARCHAR) AS v FROM s_hardware, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_hardware' AS family, 'imei' AS qualifier, 'long' AS kind, CAST(imei AS VARCHAR) AS v FROM s_hardware, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_hardware' AS family, 'imsi' AS qualifier, 'text' AS kind, CAST(imsi AS VARCHAR) AS v FROM s_hardware, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_hardware' AS family, 'time' AS qualifier, 'long' AS kind, CAST(time AS VARCHAR) AS v FROM s_hardware, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_profile' AS family, 'phonenum' AS qualifier, 'key' AS kind, CAST(phonenum AS VARCHAR) AS v FROM s_profile, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_profile' AS family, 'idcard' AS qualifier, 'text' AS kind, CAST(idcard AS VARCHAR) AS v FROM s_profile, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_profile' AS family, 'bankcard' AS qualifier, 'text' AS kind, CAST(bankcard AS VARCHAR) AS v FROM s_profile, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_profile' AS family, 'platenum' AS qualifier, 'int' AS kind, CAST(platenum AS VARCHAR) AS v FROM s_profile, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_profile' AS family, 'Name' AS qualifier, 'text' AS kind, CAST(Name AS VARCHAR) AS v FROM s_profile, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_profile' AS family, 'time' AS qualifier, 'long' AS kind, CAST(time AS VARCHAR) AS v FROM s_profile, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_passwd' AS family, 'phonenum' AS qualifier, 'key' AS kind, CAST(phonenum AS VARCHAR) AS v FROM s_passwd, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_passwd' AS family, 'site' AS qualifier, 'text' AS kind, CAST(site AS VARCHAR) AS v FROM s_passwd, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_passwd' AS family, 'account' AS qualifier, 'text' AS kind, CAST(account AS VARCHAR) AS v FROM s_passwd, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_passwd' AS family, 'pwd_hash' AS qualifier, 'text' AS kind, CAST(pwd_hash AS VARCHAR) AS v FROM s_passwd, newest WHERE day = d
  UNION ALL
  SELECT phonenum, 's_passwd' AS family, 'time' AS qualifier, 'long' AS kind, CAST(time AS VARCHAR) AS v FROM s_passwd, newest WHERE day = d
), trimmed AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS row_key, family, qualifier, kind,
         regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM stored WHERE phonenum IS NOT NULL AND v IS NOT NULL
), typed AS (
  SELECT *, CASE WHEN kind IN ('key', 'text') THEN v
                 WHEN v IN ('', 'null') OR NOT regexp_full_match(v, '[+-]?[0-9]+') THEN NULL
                 WHEN kind = 'int' THEN CAST(TRY_CAST(v AS INTEGER) AS VARCHAR)
                 ELSE CAST(TRY_CAST(v AS BIGINT) AS VARCHAR) END AS good
  FROM trimmed WHERE regexp_full_match(replace(row_key, '_', ''), '\p{Nd}+')
)
SELECT DISTINCT row_key, family, qualifier, coalesce(good, v) AS value, good IS NULL AS rejected
FROM typed WHERE good IS NOT NULL OR v NOT IN ('', 'null')
