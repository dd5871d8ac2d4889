-- Failed jobs grouped by error message.
WITH ev AS (
  SELECT log_name, line::JSON AS j FROM job_log_lines WHERE json_valid(line)
), starts AS (
  SELECT log_name, CAST(j ->> 'Job ID' AS BIGINT) AS job_id,
         make_timestamp(CAST(j ->> 'Submission Time' AS BIGINT) * 1000) AS started_at,
         coalesce(list_filter(string_split(json_extract_string(j, '$.Properties."lineage.inputs"'), ','), lambda x: x <> ''), []) AS inputs,
         coalesce(list_filter(string_split(json_extract_string(j, '$.Properties."lineage.outputs"'), ','), lambda x: x <> ''), []) AS outputs
  FROM ev WHERE j ->> 'Event' = 'SparkListenerJobStart'
), ends AS (
  SELECT DISTINCT ON (log_name, job_id) log_name, CAST(j ->> 'Job ID' AS BIGINT) AS job_id,
         make_timestamp(CAST(j ->> 'Completion Time' AS BIGINT) * 1000) AS ended_at,
         json_extract_string(j, '$."Job Result".Result') AS result,
         json_extract_string(j, '$."Job Result".Exception.Message') AS message
  FROM ev WHERE j ->> 'Event' = 'SparkListenerJobEnd'
), jobs AS (
  SELECT s.*, e.ended_at, e.result, CASE WHEN e.result = 'JobFailed' THEN e.message END AS error
  FROM starts s LEFT JOIN ends e USING (log_name, job_id)
)
SELECT error, count(*) AS jobs, count(DISTINCT log_name) AS logs, min(started_at) AS first_at, max(started_at) AS last_at
FROM jobs WHERE result = 'JobFailed' GROUP BY error
