-- Aligned account rows present in both legacy account tables.
WITH a AS (
  SELECT phonenum, qq, wx, weibo, email, jd, alipay, taobao, webstite AS website, webaccount, appname,
         appcount AS appaccount, updatetime, 1 AS src FROM legacy_usernames
  UNION ALL
  SELECT phonenum, qq, wx, weibo, email, jd, alipay, taobao, website, webaccount, appname,
         appacount AS appaccount, updatetime, 2 AS src FROM legacy_usernames2
)
SELECT phonenum, qq, wx, weibo, email, jd, alipay, taobao, website, webaccount, appname, appaccount, updatetime,
       count(*) FILTER (WHERE src = 1) AS n_first, count(*) FILTER (WHERE src = 2) AS n_second
FROM a
GROUP BY phonenum, qq, wx, weibo, email, jd, alipay, taobao, website, webaccount, appname, appaccount, updatetime
HAVING count(*) FILTER (WHERE src = 1) > 0 AND count(*) FILTER (WHERE src = 2) > 0
