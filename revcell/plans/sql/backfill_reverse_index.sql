-- Backfill documents over the three legacy tables, keys salted to 18 characters.
WITH u AS (
  SELECT DISTINCT phonenum AS k, imei AS v, updatetime AS t, 'imei' AS label
  FROM legacy_profile WHERE phonenum IS NOT NULL AND imei IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, imsi AS v, updatetime AS t, 'imsi' AS label
  FROM legacy_profile WHERE phonenum IS NOT NULL AND imsi IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, id AS v, updatetime AS t, 'idNum' AS label
  FROM legacy_profile WHERE phonenum IS NOT NULL AND id IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, bankcard AS v, updatetime AS t, 'bankCard' AS label
  FROM legacy_profile WHERE phonenum IS NOT NULL AND bankcard IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, carnum AS v, updatetime AS t, 'plateNum' AS label
  FROM legacy_profile WHERE phonenum IS NOT NULL AND carnum IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, name AS v, updatetime AS t, 'Name' AS label
  FROM legacy_profile WHERE phonenum IS NOT NULL AND name IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, wx AS v, updatetime AS t, 'weixinNick' AS label
  FROM legacy_usernames WHERE phonenum IS NOT NULL AND wx IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, qq AS v, updatetime AS t, 'qq' AS label
  FROM legacy_usernames WHERE phonenum IS NOT NULL AND qq IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, taobao AS v, updatetime AS t, 'taobaoNick' AS label
  FROM legacy_usernames WHERE phonenum IS NOT NULL AND taobao IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, weibo AS v, updatetime AS t, 'weiboNick' AS label
  FROM legacy_usernames WHERE phonenum IS NOT NULL AND weibo IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, email AS v, updatetime AS t, 'email' AS label
  FROM legacy_usernames WHERE phonenum IS NOT NULL AND email IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, wx AS v, updatetime AS t, 'weixinNick' AS label
  FROM legacy_usernames2 WHERE phonenum IS NOT NULL AND wx IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, qq AS v, updatetime AS t, 'qq' AS label
  FROM legacy_usernames2 WHERE phonenum IS NOT NULL AND qq IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, taobao AS v, updatetime AS t, 'taobaoNick' AS label
  FROM legacy_usernames2 WHERE phonenum IS NOT NULL AND taobao IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, weibo AS v, updatetime AS t, 'weiboNick' AS label
  FROM legacy_usernames2 WHERE phonenum IS NOT NULL AND weibo IS NOT NULL
  UNION ALL
  SELECT DISTINCT phonenum AS k, email AS v, updatetime AS t, 'email' AS label
  FROM legacy_usernames2 WHERE phonenum IS NOT NULL AND email IS NOT NULL
), c AS (
  SELECT regexp_replace(k, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tk, label, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pv, t FROM u
), k AS (
  SELECT *, CASE WHEN length(tk) = 18 THEN replace(tk, '-', '_')
                 WHEN length(tk) = 13 AND starts_with(tk, '861') THEN right(tk, 4) || '_' || tk
                 ELSE tk END AS pk
  FROM c WHERE regexp_full_match(replace(tk, '-', ''), '\p{Nd}+')
)
SELECT pk AS phonenum, label AS attriname, pv AS attrivalue,
       ltrim(md5('{"phonenum":"' || pk || '","attriname":"' || label || '","attrivalue":"' || label || '"}'), '0') AS id,
       coalesce(CAST(trunc(((epoch_us(t) - ((epoch_us(t) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT), 0) AS date
FROM k WHERE length(pk) = 18
