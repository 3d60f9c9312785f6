-- Latest view after loading every day present, day D at the first day's end (epoch ms) + its offset in days.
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
), first AS (
  SELECT min(day) AS d1 FROM (SELECT day FROM s_vid UNION SELECT day FROM s_hardware UNION SELECT day FROM s_profile UNION SELECT day FROM s_passwd)
), allv AS (
  SELECT row_key, family, qualifier, version, value FROM cell_store
  UNION ALL
  SELECT row_key, family, qualifier,
         epoch_ms(strptime(d1, '%Y%m%d') + INTERVAL 1 DAY) + date_diff('day', strptime(d1, '%Y%m%d'), strptime(day, '%Y%m%d')) AS version,
         value
  FROM daycells, first
)
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM allv
) WHERE rn = 1
