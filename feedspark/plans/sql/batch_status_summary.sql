-- Work-log rows, batches and event range per source system, stage, pipeline and status.
SELECT source_system, stage, pipeline, upper(trim(status)) AS status,
       count(*) AS rows, count(DISTINCT logical_batch_id) AS batches,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM work_log GROUP BY ALL
