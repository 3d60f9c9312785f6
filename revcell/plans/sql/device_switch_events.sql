-- Every change of IMEI of a number in time order.
WITH o AS (
  SELECT DISTINCT regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phonenum, time, regexp_replace(imei, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS imei FROM s_hardware
  WHERE phonenum IS NOT NULL AND regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
    AND regexp_replace(imei, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND time IS NOT NULL
), s AS (
  SELECT *, lag(imei) OVER (PARTITION BY phonenum ORDER BY time, imei) AS prev FROM o
)
SELECT phonenum, time, prev AS old_imei, imei AS new_imei FROM s WHERE prev IS NOT NULL AND prev <> imei
