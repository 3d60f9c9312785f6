-- s_vid with key and account values trimmed.
SELECT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phonenum, regexp_replace(wx, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS wx, regexp_replace(qq, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS qq, regexp_replace(taobao, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS taobao,
       regexp_replace(weibo, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS weibo, regexp_replace(email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS email, time, day
FROM s_vid
