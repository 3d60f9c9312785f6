-- The store without the placeholder number in either key form.
SELECT row_key, family, qualifier, version, value FROM cell_store
WHERE row_key NOT IN ('8610000000000', '0000_8610000000000')
