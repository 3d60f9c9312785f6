-- Latest view after the backfill at the next version, then every day present at the following versions.
WITH s_vid_r AS (
  SELECT DISTINCT phonenum, wx, qq, taobao, weibo, email, time, day FROM s_vid WHERE phonenum IS NOT NULL
), s_vid_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_vid_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
s_hardware_r AS (
  SELECT DISTINCT phonenum, imei, imsi, model, os_version, rooted, storage_gb, time, day FROM s_hardware WHERE phonenum IS NOT NULL
), s_hardware_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_hardware_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
s_profile_r AS (
  SELECT DISTINCT phonenum, idcard, bankcard, platenum, name, age, time, day FROM s_profile WHERE phonenum IS NOT NULL
), s_profile_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_profile_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
s_passwd_r AS (
  SELECT DISTINCT phonenum, site, account, pwd_hash, time, day FROM s_passwd WHERE phonenum IS NOT NULL
), s_passwd_k AS (
  SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, * FROM s_passwd_r WHERE regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
),
cells AS (
  SELECT k AS row_key, 's_vid' AS family, 'phonenum' AS qualifier, k AS value, day FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'wx', regexp_replace(CAST(wx AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'qq', regexp_replace(CAST(qq AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'taobao', regexp_replace(CAST(taobao AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'weibo', regexp_replace(CAST(weibo AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'email', regexp_replace(CAST(email AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_vid_k
  UNION ALL
  SELECT k, 's_vid', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END, day FROM s_vid_k
  UNION ALL
  SELECT k AS row_key, 's_hardware' AS family, 'phonenum' AS qualifier, k AS value, day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'IMEI ', regexp_replace(CAST(imei AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'imsi', regexp_replace(CAST(imsi AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'model', regexp_replace(CAST(model AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'os_version', regexp_replace(CAST(os_version AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'rooted', CASE WHEN regexp_replace(CAST(rooted AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS NULL OR regexp_replace(CAST(rooted AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL WHEN lower(regexp_replace(CAST(rooted AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'true' THEN 'true' ELSE 'false' END, day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'storage_gb', CASE WHEN regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(storage_gb AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS VARCHAR) END, day FROM s_hardware_k
  UNION ALL
  SELECT k, 's_hardware', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END, day FROM s_hardware_k
  UNION ALL
  SELECT k AS row_key, 's_profile' AS family, 'phonenum' AS qualifier, k AS value, day FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'idcard', regexp_replace(CAST(idcard AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'bankcard', regexp_replace(CAST(bankcard AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'platenum', regexp_replace(CAST(platenum AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'Name', regexp_replace(CAST(name AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'age', CASE WHEN regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(age AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS VARCHAR) END, day FROM s_profile_k
  UNION ALL
  SELECT k, 's_profile', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END, day FROM s_profile_k
  UNION ALL
  SELECT k AS row_key, 's_passwd' AS family, 'phonenum' AS qualifier, k AS value, day FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'site', regexp_replace(CAST(site AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'account', regexp_replace(CAST(account AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'pwd_hash', regexp_replace(CAST(pwd_hash AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), day FROM s_passwd_k
  UNION ALL
  SELECT k, 's_passwd', 'time', CASE WHEN regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('', 'null') THEN NULL ELSE CAST(CAST(regexp_replace(CAST(time AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS VARCHAR) END, day FROM s_passwd_k
), daycells AS (
  SELECT DISTINCT row_key, family, qualifier, value, day FROM cells WHERE value IS NOT NULL
), vb AS (
  SELECT max(version) + 1 AS vb FROM cell_store
), pos AS (
  SELECT day, row_number() OVER (ORDER BY day) AS i FROM (SELECT day FROM s_vid UNION SELECT day FROM s_hardware UNION SELECT day FROM s_profile UNION SELECT day FROM s_passwd)
), bp AS (
WITH p AS (
  SELECT * FROM (
    SELECT *, CASE WHEN length(t) = 18 THEN replace(t, '-', '_')
                 WHEN length(t) = 13 AND starts_with(t, '861') THEN right(t, 4) || '_' || t
                 ELSE t END AS ck FROM (
      SELECT DISTINCT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, name, gender, age, birth, company, address, bankcard, salary, capital, carnum, vin, id, telephone, updatetime FROM legacy_profile WHERE phonenum IS NOT NULL
    ) WHERE regexp_full_match(replace(t, '-', ''), '\p{Nd}+')
  ) WHERE length(ck) = 18
)
SELECT DISTINCT * FROM (
  SELECT ck AS row_key, 's_profile' AS family, 'phonenum' AS qualifier, ck AS value FROM p
  UNION ALL
  SELECT ck, 's_profile', 'name', name FROM p WHERE name IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'gender', gender FROM p WHERE gender IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'age', age FROM p WHERE age IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'birth', birth FROM p WHERE birth IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'company', company FROM p WHERE company IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'address', address FROM p WHERE address IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'bankcard', bankcard FROM p WHERE bankcard IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'salary', salary FROM p WHERE salary IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'asset', capital FROM p WHERE capital IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'platenum', carnum FROM p WHERE carnum IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'vin', vin FROM p WHERE vin IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'idcard', id FROM p WHERE id IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'telephone', telephone FROM p WHERE telephone IS NOT NULL
  UNION ALL
  SELECT ck, 's_profile', 'time', CAST(CAST(trunc(((epoch_us(updatetime) - ((epoch_us(updatetime) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT) AS VARCHAR) FROM p WHERE updatetime IS NOT NULL
)
), ba AS (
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
), allv AS (
  SELECT row_key, family, qualifier, version, value FROM cell_store
  UNION ALL SELECT row_key, family, qualifier, vb, value FROM (SELECT * FROM bp UNION SELECT * FROM ba), vb
  UNION ALL SELECT row_key, family, qualifier, vb + i, value FROM daycells JOIN pos USING (day), vb
)
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM allv
) WHERE rn = 1
