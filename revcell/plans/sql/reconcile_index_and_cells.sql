-- Keys of the newest day that reached only the index or only the cells.
WITH idx AS (
WITH u AS (
  SELECT DISTINCT phonenum AS k, imei AS v, time AS t, 'imei' AS label
  FROM s_hardware WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND imei IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, imsi AS v, time AS t, 'imsi' AS label
  FROM s_hardware WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND imsi IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, idcard AS v, time AS t, 'idNum' AS label
  FROM s_profile WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND idcard IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, bankcard AS v, time AS t, 'bankCard' AS label
  FROM s_profile WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND bankcard IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, platenum AS v, time AS t, 'plateNum' AS label
  FROM s_profile WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND platenum IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, name AS v, time AS t, 'Name' AS label
  FROM s_profile WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND name IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, wx AS v, time AS t, 'weixinNick' AS label
  FROM s_vid WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND wx IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, qq AS v, time AS t, 'qq' AS label
  FROM s_vid WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND qq IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, taobao AS v, time AS t, 'taobaoNick' AS label
  FROM s_vid WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND taobao IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, weibo AS v, time AS t, 'weiboNick' AS label
  FROM s_vid WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND weibo IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, email AS v, time AS t, 'email' AS label
  FROM s_vid WHERE day = (SELECT max(day) FROM (SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_vid)) AND phonenum IS NOT NULL AND email IS NOT NULL
), c AS (
  SELECT regexp_replace(k, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pk, label, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pv, t FROM u
)
SELECT pk AS phonenum, label AS attriname, pv AS attrivalue,
       ltrim(md5('{"phonenum":"' || pk || '","attriname":"' || label || '","attrivalue":"' || label || '"}'), '0') AS id,
       coalesce(t, 0) AS date
FROM c
WHERE regexp_full_match(replace(pk, '_', ''), '\p{Nd}+')
), wide AS (
WITH s_vid_r AS (
  SELECT DISTINCT phonenum, wx, qq, taobao, weibo, email, time FROM s_vid WHERE day = (SELECT max(day) FROM (SELECT day FROM s_vid UNION ALL SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_passwd)) AND phonenum IS NOT NULL
), s_vid_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_vid_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
s_hardware_r AS (
  SELECT DISTINCT phonenum, imei, imsi, model, os_version, rooted, storage_gb, time FROM s_hardware WHERE day = (SELECT max(day) FROM (SELECT day FROM s_vid UNION ALL SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_passwd)) AND phonenum IS NOT NULL
), s_hardware_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_hardware_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
s_profile_r AS (
  SELECT DISTINCT phonenum, idcard, bankcard, platenum, name, age, time FROM s_profile WHERE day = (SELECT max(day) FROM (SELECT day FROM s_vid UNION ALL SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_passwd)) AND phonenum IS NOT NULL
), s_profile_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_profile_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
s_passwd_r AS (
  SELECT DISTINCT phonenum, site, account, pwd_hash, time FROM s_passwd WHERE day = (SELECT max(day) FROM (SELECT day FROM s_vid UNION ALL SELECT day FROM s_hardware UNION ALL SELECT day FROM s_profile UNION ALL SELECT day FROM s_passwd)) AND phonenum IS NOT NULL
), s_passwd_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_passwd_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
cells AS (
  SELECT k AS row_key, 's_vid' AS family, 'phonenum' AS qualifier, k AS value FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'wx', regexp_replace(CAST(wx AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'qq', regexp_replace(CAST(qq AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'taobao', regexp_replace(CAST(taobao AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'weibo', regexp_replace(CAST(weibo AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'email', regexp_replace(CAST(email AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END FROM s_vid_k
  UNION ALL
  SELECT k AS row_key, 's_hardware' AS family, 'phonenum' AS qualifier, k AS value FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'IMEI ', regexp_replace(CAST(imei AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'imsi', regexp_replace(CAST(imsi AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'model', regexp_replace(CAST(model AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'os_version', regexp_replace(CAST(os_version AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'rooted', CASE WHEN regexp_replace(CAST(rooted AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS NULL OR regexp_replace(CAST(rooted AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL WHEN lower(regexp_replace(CAST(rooted AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'true' THEN 'true' ELSE 'false' END FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'storage_gb', CASE WHEN regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS VARCHAR) END FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END FROM s_hardware_k
  UNION ALL
  SELECT k AS row_key, 's_profile' AS family, 'phonenum' AS qualifier, k AS value FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'idcard', regexp_replace(CAST(idcard AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'bankcard', regexp_replace(CAST(bankcard AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'platenum', regexp_replace(CAST(platenum AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'Name', regexp_replace(CAST(name AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'age', CASE WHEN regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS VARCHAR) END FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END FROM s_profile_k
  UNION ALL
  SELECT k AS row_key, 's_passwd' AS family, 'phonenum' AS qualifier, k AS value FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'site', regexp_replace(CAST(site AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'account', regexp_replace(CAST(account AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'pwd_hash', regexp_replace(CAST(pwd_hash AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END FROM s_passwd_k
)
SELECT DISTINCT row_key, family, qualifier, value FROM cells WHERE value IS NOT NULL
), k AS (
  SELECT DISTINCT phonenum, 1 AS b FROM idx UNION ALL SELECT DISTINCT row_key, 2 FROM wide
), m AS (
  SELECT phonenum, bit_or(b) AS m FROM k GROUP BY 1
)
SELECT phonenum, CASE WHEN m = 1 THEN 'index' ELSE 'wide' END AS only_in FROM m WHERE m <> 3
