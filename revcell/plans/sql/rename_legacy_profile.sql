-- The legacy profile under current column names.
SELECT phonenum, name, gender, age, birth, company, address, bankcard, salary, capital AS asset, carnum AS platenum,
       vin, id AS idcard, telephone, updatetime AS time
FROM legacy_profile
