-- Account values of s_vid, one row per non-null value.
SELECT * FROM (
  SELECT phonenum, time, day, 'weixinNick' AS attriname, wx AS attrivalue FROM s_vid
  UNION ALL SELECT phonenum, time, day, 'qq', qq FROM s_vid
  UNION ALL SELECT phonenum, time, day, 'taobaoNick', taobao FROM s_vid
  UNION ALL SELECT phonenum, time, day, 'weiboNick', weibo FROM s_vid
  UNION ALL SELECT phonenum, time, day, 'email', email FROM s_vid
) WHERE attrivalue IS NOT NULL
