-- Per application log: id, start, end, completeness and job counts.
WITH ev AS (
  SELECT log_name, json_valid(line) AS ok, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM job_log_lines
), starts AS (
  SELECT log_name, CAST(j ->> 'Job ID' AS BIGINT) AS job_id FROM ev WHERE ok AND j ->> 'Event' = 'SparkListenerJobStart'
), ends AS (
  SELECT DISTINCT log_name, CAST(j ->> 'Job ID' AS BIGINT) AS job_id FROM ev WHERE ok AND j ->> 'Event' = 'SparkListenerJobEnd'
), running AS (
  SELECT s.log_name, count(*) AS n FROM starts s LEFT JOIN ends e USING (log_name, job_id) WHERE e.job_id IS NULL GROUP BY s.log_name
), per_log AS (
  SELECT log_name,
         max(CASE WHEN ok AND j ->> 'Event' = 'SparkListenerApplicationStart' THEN j ->> 'App ID' END) AS app_id,
         max(CASE WHEN ok AND j ->> 'Event' = 'SparkListenerApplicationStart' THEN make_timestamp(CAST(j ->> 'Timestamp' AS BIGINT) * 1000) END) AS started_at,
         max(CASE WHEN ok AND j ->> 'Event' = 'SparkListenerApplicationEnd' THEN make_timestamp(CAST(j ->> 'Timestamp' AS BIGINT) * 1000) END) AS ended_at,
         coalesce(bool_or(ok AND j ->> 'Event' = 'SparkListenerApplicationEnd'), false) AS complete,
         bool_or(NOT ok) AS truncated,
         count(*) FILTER (WHERE ok AND j ->> 'Event' = 'SparkListenerJobStart') AS jobs,
         count(*) FILTER (WHERE ok AND j ->> 'Event' = 'SparkListenerJobEnd' AND json_extract_string(j, '$."Job Result".Result') = 'JobFailed') AS failed_jobs
  FROM ev GROUP BY log_name
)
SELECT p.*, coalesce(r.n, 0) AS running_jobs FROM per_log p LEFT JOIN running r USING (log_name)
