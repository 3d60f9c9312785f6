-- The newest day's documents in the registered index field order.
WITH d AS (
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
)
SELECT id, phonenum, attriname, attrivalue, date FROM d
