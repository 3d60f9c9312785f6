-- s_vid without exact repeats.
SELECT DISTINCT * FROM s_vid
