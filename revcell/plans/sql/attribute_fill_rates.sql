-- Fill profile of every text column of the source tables.
WITH v AS (
  SELECT 's_vid' AS "table", 'wx' AS "column", wx AS value FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'qq' AS "column", qq AS value FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'taobao' AS "column", taobao AS value FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'weibo' AS "column", weibo AS value FROM s_vid
  UNION ALL SELECT 's_vid' AS "table", 'email' AS "column", email AS value FROM s_vid
  UNION ALL SELECT 's_hardware' AS "table", 'imei' AS "column", imei AS value FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'imsi' AS "column", imsi AS value FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'model' AS "column", model AS value FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'os_version' AS "column", os_version AS value FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'rooted' AS "column", rooted AS value FROM s_hardware
  UNION ALL SELECT 's_hardware' AS "table", 'storage_gb' AS "column", storage_gb AS value FROM s_hardware
  UNION ALL SELECT 's_profile' AS "table", 'idcard' AS "column", idcard AS value FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'bankcard' AS "column", bankcard AS value FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'platenum' AS "column", platenum AS value FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'name' AS "column", name AS value FROM s_profile
  UNION ALL SELECT 's_profile' AS "table", 'age' AS "column", age AS value FROM s_profile
  UNION ALL SELECT 's_passwd' AS "table", 'site' AS "column", site AS value FROM s_passwd
  UNION ALL SELECT 's_passwd' AS "table", 'account' AS "column", account AS value FROM s_passwd
  UNION ALL SELECT 's_passwd' AS "table", 'pwd_hash' AS "column", pwd_hash AS value FROM s_passwd
  UNION ALL SELECT 'legacy_profile' AS "table", 'name' AS "column", name AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'gender' AS "column", gender AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'age' AS "column", age AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'birth' AS "column", birth AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'company' AS "column", company AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'address' AS "column", address AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'bankcard' AS "column", bankcard AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'salary' AS "column", salary AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'capital' AS "column", capital AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'carnum' AS "column", carnum AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'vin' AS "column", vin AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'id' AS "column", id AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'telephone' AS "column", telephone AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'imei' AS "column", imei AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_profile' AS "table", 'imsi' AS "column", imsi AS value FROM legacy_profile
  UNION ALL SELECT 'legacy_usernames' AS "table", 'qq' AS "column", qq AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'wx' AS "column", wx AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'weibo' AS "column", weibo AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'email' AS "column", email AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'jd' AS "column", jd AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'alipay' AS "column", alipay AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'taobao' AS "column", taobao AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'webstite' AS "column", webstite AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'webaccount' AS "column", webaccount AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'appname' AS "column", appname AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames' AS "table", 'appcount' AS "column", appcount AS value FROM legacy_usernames
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'qq' AS "column", qq AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'wx' AS "column", wx AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'weibo' AS "column", weibo AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'email' AS "column", email AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'jd' AS "column", jd AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'alipay' AS "column", alipay AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'taobao' AS "column", taobao AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'website' AS "column", website AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'webaccount' AS "column", webaccount AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'appname' AS "column", appname AS value FROM legacy_usernames2
  UNION ALL SELECT 'legacy_usernames2' AS "table", 'appacount' AS "column", appacount AS value FROM legacy_usernames2
), a AS (
  SELECT "table", "column", count(*) AS rows,
         count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS blanks,
         count(*) FILTER (WHERE lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'null') AS null_words,
         count(DISTINCT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS distinct_values,
         CAST(max(length(value)) AS INTEGER) AS max_length
  FROM v GROUP BY ALL
)
SELECT "table", "column", rows, nulls, blanks, null_words, rows - nulls - blanks - null_words AS filled,
       distinct_values, max_length FROM a
