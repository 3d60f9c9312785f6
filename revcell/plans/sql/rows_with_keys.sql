-- s_vid rows with a key.
SELECT * FROM s_vid WHERE phonenum IS NOT NULL
