-- s_vid without exact repeated rows.
SELECT DISTINCT phonenum, wx, qq, taobao, weibo, email, time, day FROM s_vid
