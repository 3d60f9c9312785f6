-- s_vid rows whose trimmed key is digits apart from underscores.
SELECT * FROM s_vid WHERE phonenum IS NOT NULL AND regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ''), '\p{Nd}+')
