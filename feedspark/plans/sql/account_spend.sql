-- Records, exact spend and credits per account over complete files.
WITH s AS (
  SELECT hex(record_bytes) AS h FROM feed_records
  WHERE octet_length(record_bytes) = 150
    AND file_uri NOT IN (SELECT file_uri FROM feed_records WHERE octet_length(record_bytes) <> 150)
), v AS (
  SELECT
    CASE WHEN regexp_full_match(substr(h, 113, 10), '(40)*(F[0-9])+')
         THEN CAST(replace(regexp_replace(substr(h, 113, 10), '^(40)+', ''), 'F', '') AS INTEGER) END AS account_id,
    CASE WHEN regexp_full_match(substr(h, 161, 12), '[0-9]{11}[CDF]')
         THEN CAST(substr(h, 161, 11) AS DECIMAL(18, 0)) * 0.01
              * CASE WHEN substr(h, 172, 1) = 'D' THEN -1 ELSE 1 END END AS invoice_cost
  FROM s
)
SELECT account_id, count(*) AS records, CAST(sum(invoice_cost) AS DECIMAL(21, 2)) AS total_cost,
       count(*) FILTER (WHERE invoice_cost < 0) AS credits
FROM v GROUP BY account_id
