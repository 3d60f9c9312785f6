-- Index documents rebuilt from the latest store values.
WITH l AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM cell_store
  ) WHERE rn = 1
), m(family, qualifier, label) AS (
  VALUES ('s_hardware', 'imei', 'imei'), ('s_hardware', 'IMEI', 'imei'), ('s_hardware', 'imsi', 'imsi'), ('s_profile', 'idcard', 'idNum'), ('s_profile', 'bankcard', 'bankCard'), ('s_profile', 'platenum', 'plateNum'), ('s_profile', 'name', 'Name'), ('s_vid', 'wx', 'weixinNick'), ('s_vid', 'qq', 'qq'), ('s_vid', 'taobao', 'taobaoNick'), ('s_vid', 'weibo', 'weiboNick'), ('s_vid', 'email', 'email')
), t AS (
  SELECT row_key, family, value AS t FROM l WHERE qualifier = 'time'
)
SELECT l.row_key AS phonenum, m.label AS attriname, regexp_replace(l.value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS attrivalue,
       ltrim(md5('{"phonenum":"' || l.row_key || '","attriname":"' || m.label || '","attrivalue":"' || m.label || '"}'), '0') AS id,
       coalesce(CASE WHEN regexp_full_match(t.t, '[+-]?[0-9]+') THEN TRY_CAST(t.t AS BIGINT) END, 0) AS date
FROM l JOIN m ON l.family = m.family AND l.qualifier = m.qualifier
LEFT JOIN t ON t.row_key = l.row_key AND t.family = l.family
