-- Numbers carrying the all-zero device or SIM id, over every day.
WITH docs AS (
WITH u AS (
  SELECT DISTINCT phonenum AS k, imei AS v, time AS t, day, 'imei' AS label
  FROM s_hardware WHERE true AND phonenum IS NOT NULL AND imei IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, imsi AS v, time AS t, day, 'imsi' AS label
  FROM s_hardware WHERE true AND phonenum IS NOT NULL AND imsi IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, idcard AS v, time AS t, day, 'idNum' AS label
  FROM s_profile WHERE true AND phonenum IS NOT NULL AND idcard IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, bankcard AS v, time AS t, day, 'bankCard' AS label
  FROM s_profile WHERE true AND phonenum IS NOT NULL AND bankcard IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, platenum AS v, time AS t, day, 'plateNum' AS label
  FROM s_profile WHERE true AND phonenum IS NOT NULL AND platenum IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, name AS v, time AS t, day, 'Name' AS label
  FROM s_profile WHERE true AND phonenum IS NOT NULL AND name IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, wx AS v, time AS t, day, 'weixinNick' AS label
  FROM s_vid WHERE true AND phonenum IS NOT NULL AND wx IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, qq AS v, time AS t, day, 'qq' AS label
  FROM s_vid WHERE true AND phonenum IS NOT NULL AND qq IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, taobao AS v, time AS t, day, 'taobaoNick' AS label
  FROM s_vid WHERE true AND phonenum IS NOT NULL AND taobao IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, weibo AS v, time AS t, day, 'weiboNick' AS label
  FROM s_vid WHERE true AND phonenum IS NOT NULL AND weibo IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, email AS v, time AS t, day, 'email' AS label
  FROM s_vid WHERE true AND phonenum IS NOT NULL AND email IS NOT NULL
), c AS (
  SELECT regexp_replace(k, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pk, label, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pv, t, day FROM u
)
SELECT pk AS phonenum, label AS attriname, pv AS attrivalue,
       ltrim(md5('{"phonenum":"' || pk || '","attriname":"' || label || '","attrivalue":"' || label || '"}'), '0') AS id,
       coalesce(t, 0) AS date, day
FROM c
WHERE regexp_full_match(replace(pk, '_', ''), '\p{Nd}+')
)
SELECT attriname, attrivalue, phonenum, count(*) AS documents,
       min(CASE WHEN date <> 0 THEN date END) AS first_date, max(CASE WHEN date <> 0 THEN date END) AS last_date,
       CAST(count(DISTINCT day) AS INTEGER) AS days
FROM docs
WHERE (attriname = 'imei' AND attrivalue = '000000000000000') OR (attriname = 'imsi' AND attrivalue = '000000000000000')
GROUP BY ALL
