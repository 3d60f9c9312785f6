-- Legacy profile rows whose salted key has the canonical width.
SELECT * FROM (
  SELECT *, CASE WHEN length(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 18 THEN replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '-', '_')
                 WHEN length(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 13 AND starts_with(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '861') THEN right(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 4) || '_' || regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                 ELSE regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS canonical_key FROM legacy_profile
  WHERE phonenum IS NOT NULL AND regexp_full_match(replace(regexp_replace(phonenum, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '-', ''), '\p{Nd}+')
) WHERE length(canonical_key) = 18
