-- The 23 characters after the first '_TfrDt_' of each listed path.
SELECT path, CASE WHEN strpos(path, '_TfrDt_') > 0 THEN substr(path, strpos(path, '_TfrDt_') + 7, 23) END AS token
FROM feed_listing
