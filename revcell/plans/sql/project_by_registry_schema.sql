-- The newest day of s_profile through its latest schema, distinct rows.
SELECT DISTINCT phonenum AS phonenum, idcard AS idcard, bankcard AS bankcard,
       platenum AS platenum, name AS "Name", age AS age, time AS time
FROM s_profile WHERE day = (SELECT max(day) FROM s_profile) AND phonenum IS NOT NULL
