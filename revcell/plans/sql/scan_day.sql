-- The newest day of s_vid.
SELECT * FROM s_vid WHERE day = (SELECT max(day) FROM s_vid)
