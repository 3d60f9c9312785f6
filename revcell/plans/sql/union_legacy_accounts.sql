-- Both legacy account tables under current names, repeats across them kept.
SELECT phonenum, qq, wx, weibo, email, jd, alipay, taobao, webstite AS website, webaccount, appname,
       appcount AS appaccount, updatetime AS time FROM legacy_usernames
UNION ALL
SELECT phonenum, qq, wx, weibo, email, jd, alipay, taobao, website, webaccount, appname,
       appacount AS appaccount, updatetime AS time FROM legacy_usernames2
