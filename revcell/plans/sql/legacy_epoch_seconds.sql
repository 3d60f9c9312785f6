-- Legacy profile update times in whole epoch seconds.
SELECT phonenum, updatetime,
       CAST(trunc(((epoch_us(updatetime) - ((epoch_us(updatetime) % 1000) + 1000) % 1000) // 1000) / 1000) AS BIGINT) AS seconds
FROM legacy_profile
