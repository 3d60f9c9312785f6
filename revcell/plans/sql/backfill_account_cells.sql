-- Both legacy account tables as s_vid cells under salted keys.
WITH a AS (
  SELECT * FROM (
    SELECT *, CASE WHEN length(t) = 18 THEN replace(t, '-', '_')
                 WHEN length(t) = 13 AND starts_with(t, '861') THEN right(t, 4) || '_' || t
                 ELSE t END AS ck FROM (
      SELECT DISTINCT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, qq, wx, weibo, email, jd, alipay, taobao, webstite, webaccount, appname, appcount, updatetime FROM legacy_usernames WHERE phonenum IS NOT NULL
    ) WHERE regexp_full_match(replace(t, '-', ''), '\p{Nd}+')
  ) WHERE length(ck) = 18
), b AS (
  SELECT * FROM (
    SELECT *, CASE WHEN length(t) = 18 THEN replace(t, '-', '_')
                 WHEN length(t) = 13 AND starts_with(t, '861') THEN right(t, 4) || '_' || t
                 ELSE t END AS ck FROM (
      SELECT DISTINCT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, qq, wx, weibo, email, jd, alipay, taobao, website, webaccount, appname, appacount, updatetime FROM legacy_usernames2 WHERE phonenum IS NOT NULL
    ) WHERE regexp_full_match(replace(t, '-', ''), '\p{Nd}+')
  ) WHERE length(ck) = 18
)
SELECT DISTINCT * FROM (
  SELECT ck AS row_key, 's_vid' AS family, 'phonenum' AS qualifier, ck AS value FROM a
  UNION ALL
  SELECT ck, 's_vid', 'qq', qq FROM a WHERE qq IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'wx', wx FROM a WHERE wx IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'weibo', weibo FROM a WHERE weibo IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'email', email FROM a WHERE email IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'jd', jd FROM a WHERE jd IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'alipay', alipay FROM a WHERE alipay IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'taobao', taobao FROM a WHERE taobao IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'website', webstite FROM a WHERE webstite IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'webaccount', webaccount FROM a WHERE webaccount IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'appname', appname FROM a WHERE appname IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'appaccount', appcount FROM a WHERE appcount IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'time', CAST(CAST(trunc(((epoch_us(updatetime) - ((epoch_us(updatetime) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT) AS VARCHAR) FROM a WHERE updatetime IS NOT NULL
  UNION ALL
  SELECT ck AS row_key, 's_vid' AS family, 'phonenum' AS qualifier, ck AS value FROM b
  UNION ALL
  SELECT ck, 's_vid', 'qq', qq FROM b WHERE qq IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'wx', wx FROM b WHERE wx IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'weibo', weibo FROM b WHERE weibo IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'email', email FROM b WHERE email IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'jd', jd FROM b WHERE jd IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'alipay', alipay FROM b WHERE alipay IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'taobao', taobao FROM b WHERE taobao IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'website', website FROM b WHERE website IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'webaccount', webaccount FROM b WHERE webaccount IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'appname', appname FROM b WHERE appname IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'appaccount', appacount FROM b WHERE appacount IS NOT NULL
  UNION ALL
  SELECT ck, 's_vid', 'time', CAST(CAST(trunc(((epoch_us(updatetime) - ((epoch_us(updatetime) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT) AS VARCHAR) FROM b WHERE updatetime IS NOT NULL
)
