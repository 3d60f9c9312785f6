-- Legacy profile history as s_profile cells under salted keys.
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
