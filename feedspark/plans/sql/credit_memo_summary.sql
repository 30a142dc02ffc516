-- Credits against gross and net amounts per vendor with at least one credit.
WITH s AS (
  SELECT hex(record_bytes) AS h FROM feed_records
  WHERE octet_length(record_bytes) = 150
    AND file_uri NOT IN (SELECT file_uri FROM feed_records WHERE octet_length(record_bytes) <> 150)
), v AS (
  SELECT
    CASE WHEN regexp_full_match(substr(h, 1, 22), '(40)*(F[0-9])+')
         THEN CAST(replace(regexp_replace(substr(h, 1, 22), '^(40)+', ''), 'F', '') AS BIGINT) END AS vendor_id,
    CASE WHEN regexp_full_match(substr(h, 161, 12), '[0-9]{11}[CDF]')
         THEN CAST(substr(h, 161, 11) AS DECIMAL(18, 0)) * 0.01
              * CASE WHEN substr(h, 172, 1) = 'D' THEN -1 ELSE 1 END END AS invoice_cost
  FROM s
)
SELECT vendor_id,
       count(*) FILTER (WHERE invoice_cost < 0) AS credits,
       CAST(sum(invoice_cost) FILTER (WHERE invoice_cost < 0) AS DECIMAL(21, 2)) AS credit_total,
       CAST(sum(invoice_cost) FILTER (WHERE invoice_cost > 0) AS DECIMAL(21, 2)) AS gross_total,
       CAST(sum(invoice_cost) AS DECIMAL(21, 2)) AS net_total
FROM v WHERE vendor_id IS NOT NULL
GROUP BY vendor_id HAVING count(*) FILTER (WHERE invoice_cost < 0) > 0
