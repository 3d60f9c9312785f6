-- Attribute-mode and value-mode ids of every account value of s_vid.
WITH u AS (
  SELECT phonenum, 'weixinNick' AS attriname, wx AS v FROM s_vid
  UNION ALL SELECT phonenum, 'qq', qq FROM s_vid
  UNION ALL SELECT phonenum, 'taobaoNick', taobao FROM s_vid
  UNION ALL SELECT phonenum, 'weiboNick', weibo FROM s_vid
  UNION ALL SELECT phonenum, 'email', email FROM s_vid
), t AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phonenum, attriname, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS attrivalue FROM u
  WHERE phonenum IS NOT NULL AND v IS NOT NULL
)
SELECT phonenum, attriname, attrivalue, ltrim(md5('{"phonenum":"' || phonenum || '","attriname":"' || attriname || '","attrivalue":"' || attriname || '"}'), '0') AS id,
       ltrim(md5('{"phonenum":"' || phonenum || '","attriname":"' || attriname || '","attrivalue":"' || attrivalue || '"}'), '0') AS value_id
FROM t
