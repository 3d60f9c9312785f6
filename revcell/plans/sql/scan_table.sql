-- All rows of s_vid.
SELECT * FROM s_vid
