-- Per stage: task counts, lower-median and max task time, records read, skew flag.
WITH ev AS (
  SELECT log_name, line::JSON AS j FROM job_log_lines WHERE json_valid(line)
), tasks AS (
  SELECT log_name, CAST(j ->> 'Stage ID' AS BIGINT) AS stage_id,
         CAST(json_extract_string(j, '$."Task Info"."Finish Time"') AS BIGINT) - CAST(json_extract_string(j, '$."Task Info"."Launch Time"') AS BIGINT) AS ms,
         coalesce(CAST(json_extract_string(j, '$."Task Info".Failed') AS BOOLEAN), false) AS failed,
         coalesce(CAST(json_extract_string(j, '$."Task Metrics"."Input Metrics"."Records Read"') AS BIGINT), 0) AS records
  FROM ev WHERE j ->> 'Event' = 'SparkListenerTaskEnd'
), stats AS (
  SELECT log_name, stage_id, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
         quantile_disc(ms, 0.5) AS median_ms, max(ms) AS max_ms, sum(records) AS records_read
  FROM tasks GROUP BY log_name, stage_id
), declared AS (
  SELECT log_name, CAST(json_extract_string(j, '$."Stage Info"."Stage ID"') AS BIGINT) AS stage_id,
         max(CAST(json_extract_string(j, '$."Stage Info"."Number of Tasks"') AS BIGINT)) AS declared_tasks
  FROM ev WHERE j ->> 'Event' = 'SparkListenerStageCompleted' GROUP BY ALL
)
SELECT s.log_name, s.stage_id, s.tasks, s.failed_tasks, s.median_ms, s.max_ms, CAST(s.records_read AS BIGINT) AS records_read,
       s.max_ms > 5 * s.median_ms AS skewed, d.declared_tasks
FROM stats s LEFT JOIN declared d USING (log_name, stage_id)
