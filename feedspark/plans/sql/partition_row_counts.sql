-- Records, files and distinct vendors per landing partition, over every full slice.
WITH s AS (
  SELECT file_uri, hex(record_bytes) AS h
  FROM feed_records WHERE octet_length(record_bytes) = 150
), v AS (
  SELECT file_uri,
         CASE WHEN regexp_full_match(substr(h, 1, 22), '(40)*(F[0-9])+')
              THEN CAST(replace(regexp_replace(substr(h, 1, 22), '^(40)+', ''), 'F', '') AS BIGINT) END AS vendor_id,
         CASE WHEN strpos(file_uri, 'partn_key_yr_hr=') > 0
              THEN split_part(substr(file_uri, strpos(file_uri, 'partn_key_yr_hr=') + 16), '/', 1) END AS partn_key_yr_hr
  FROM s
)
SELECT partn_key_yr_hr, count(*) AS records, count(DISTINCT file_uri) AS files, count(DISTINCT vendor_id) AS vendors
FROM v GROUP BY partn_key_yr_hr
