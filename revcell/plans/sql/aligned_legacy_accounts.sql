-- Both legacy account tables under today's names, distinct within each source.
SELECT DISTINCT 'legacy_usernames' AS source, phonenum, qq AS qq, wx AS wx, weibo AS weibo, email AS email, jd AS jd, alipay AS alipay, taobao AS taobao, webstite AS website, webaccount AS webaccount, appname AS appname, appcount AS appaccount, updatetime AS time
FROM legacy_usernames WHERE phonenum IS NOT NULL
UNION ALL
SELECT DISTINCT 'legacy_usernames2' AS source, phonenum, qq AS qq, wx AS wx, weibo AS weibo, email AS email, jd AS jd, alipay AS alipay, taobao AS taobao, website AS website, webaccount AS webaccount, appname AS appname, appacount AS appaccount, updatetime AS time
FROM legacy_usernames2 WHERE phonenum IS NOT NULL
