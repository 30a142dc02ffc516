-- Packed amounts with two implied decimals, per full slice.
WITH s AS (
  SELECT file_uri, record_index, hex(record_bytes) AS h FROM feed_records WHERE octet_length(record_bytes) = 150
)
SELECT file_uri, record_index,
  CASE WHEN regexp_full_match(substr(h, 147, 4), '[0-9]{3}[CDF]')
       THEN CAST(substr(h, 147, 3) AS DECIMAL(18, 0)) * 0.01 * CASE WHEN substr(h, 150, 1) = 'D' THEN -1 ELSE 1 END END AS discount_percent,
  CASE WHEN regexp_full_match(substr(h, 151, 10), '[0-9]{9}[CDF]')
       THEN CAST(substr(h, 151, 9) AS DECIMAL(18, 0)) * 0.01 * CASE WHEN substr(h, 160, 1) = 'D' THEN -1 ELSE 1 END END AS discount_amount,
  CASE WHEN regexp_full_match(substr(h, 161, 12), '[0-9]{11}[CDF]')
       THEN CAST(substr(h, 161, 11) AS DECIMAL(18, 0)) * 0.01 * CASE WHEN substr(h, 172, 1) = 'D' THEN -1 ELSE 1 END END AS invoice_cost,
  CASE WHEN regexp_full_match(substr(h, 173, 12), '[0-9]{11}[CDF]')
       THEN CAST(substr(h, 173, 11) AS DECIMAL(18, 0)) * 0.01 * CASE WHEN substr(h, 184, 1) = 'D' THEN -1 ELSE 1 END END AS retail_amount,
  CASE WHEN regexp_full_match(substr(h, 185, 10), '[0-9]{9}[CDF]')
       THEN CAST(substr(h, 185, 9) AS DECIMAL(18, 0)) * 0.01 * CASE WHEN substr(h, 194, 1) = 'D' THEN -1 ELSE 1 END END AS allowance_amount
FROM s
