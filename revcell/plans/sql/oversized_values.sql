-- Values longer than 1000 UTF-8 bytes, per table, column and value.
WITH v AS (
  SELECT 's_vid' AS "table", 'wx' AS "column", wx AS value, phonenum FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'qq' AS "column", qq AS value, phonenum FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'taobao' AS "column", taobao AS value, phonenum FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'weibo' AS "column", weibo AS value, phonenum FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'email' AS "column", email AS value, phonenum FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", 'imei' AS "column", imei AS value, phonenum FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'imsi' AS "column", imsi AS value, phonenum FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'model' AS "column", model AS value, phonenum FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'os_version' AS "column", os_version AS value, phonenum FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'rooted' AS "column", rooted AS value, phonenum FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'storage_gb' AS "column", storage_gb AS value, phonenum FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", 'idcard' AS "column", idcard AS value, phonenum FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'bankcard' AS "column", bankcard AS value, phonenum FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'platenum' AS "column", platenum AS value, phonenum FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'name' AS "column", name AS value, phonenum FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'age' AS "column", age AS value, phonenum FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", 'site' AS "column", site AS value, phonenum FROM s_passwd
  UNION ALL SELECT 's_passwd' AS "table", 'account' AS "column", account AS value, phonenum FROM s_passwd
  UNION ALL SELECT 's_passwd' AS "table", 'pwd_hash' AS "column", pwd_hash AS value, phonenum FROM s_passwd
  UNION ALL SELECT 'legacy_profile' AS "table", 'name' AS "column", name AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'gender' AS "column", gender AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'age' AS "column", age AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'birth' AS "column", birth AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'company' AS "column", company AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'address' AS "column", address AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'bankcard' AS "column", bankcard AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'salary' AS "column", salary AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'capital' AS "column", capital AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'carnum' AS "column", carnum AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'vin' AS "column", vin AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'id' AS "column", id AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'telephone' AS "column", telephone AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'imei' AS "column", imei AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'imsi' AS "column", imsi AS value, phonenum FROM legacy_profile
  UNION ALL SELECT 'legacy_usernames' AS "table", 'qq' AS "column", qq AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'wx' AS "column", wx AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'weibo' AS "column", weibo AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'email' AS "column", email AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'jd' AS "column", jd AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'alipay' AS "column", alipay AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'taobao' AS "column", taobao AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'webstite' AS "column", webstite AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'webaccount' AS "column", webaccount AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'appname' AS "column", appname AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'appcount' AS "column", appcount AS value, phonenum FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'qq' AS "column", qq AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'wx' AS "column", wx AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'weibo' AS "column", weibo AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'email' AS "column", email AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'jd' AS "column", jd AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'alipay' AS "column", alipay AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'taobao' AS "column", taobao AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'website' AS "column", website AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'webaccount' AS "column", webaccount AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'appname' AS "column", appname AS value, phonenum FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'appacount' AS "column", appacount AS value, phonenum FROM legacy_usernames2
)
SELECT "table", "column", value, CAST(strlen(value) AS INTEGER) AS bytes, CAST(length(value) AS INTEGER) AS chars,
       count(*) AS rows, count(DISTINCT phonenum) AS keys
FROM v WHERE strlen(value) > 1000 GROUP BY ALL
