-- A report card per refresh run: fetch results and the outcome of its Spark applications.
WITH ev AS (
  SELECT log_name, line::JSON AS j FROM job_log_lines WHERE json_valid(line)
), starts AS (
  SELECT log_name, CAST(j ->> 'Job ID' AS BIGINT) AS job_id,
         make_timestamp(CAST(j ->> 'Submission Time' AS BIGINT) * 1000) AS started_at,
         TRY_CAST(json_extract_string(j, '$.Properties."run.id"') AS BIGINT) AS run_id,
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
), ended_logs AS (
  SELECT DISTINCT log_name FROM ev WHERE j ->> 'Event' = 'SparkListenerApplicationEnd'
), log_ok AS (
  SELECT log_name, bool_and(coalesce(result = 'JobSucceeded', false)) AND log_name IN (SELECT log_name FROM ended_logs) AS app_ok
  FROM jobs GROUP BY log_name
), apps AS (
  SELECT r.run_id, count(*) AS apps, count(*) FILTER (WHERE o.app_ok) AS apps_ok
  FROM (SELECT DISTINCT run_id, log_name FROM jobs WHERE run_id IS NOT NULL) r JOIN log_ok o USING (log_name) GROUP BY r.run_id
), runs AS (
  SELECT run_id, count(DISTINCT attempt) AS attempts, max(attempt) AS attempt FROM meta_replies GROUP BY run_id
), totals AS (
  SELECT m.run_id, arg_max(TRY_CAST(json_extract_string(m.body, '$.total') AS BIGINT), m.requested_at) AS total
  FROM meta_replies m JOIN runs USING (run_id, attempt) WHERE m.status = 200 GROUP BY m.run_id
), pages AS (
  SELECT f.run_id, count(DISTINCT f.page) FILTER (WHERE f.status = 200) AS pages_ok,
         count(DISTINCT f.worker) FILTER (WHERE f.status IS DISTINCT FROM 200) AS failed_workers
  FROM fetch_pages f JOIN runs USING (run_id, attempt) GROUP BY f.run_id
)
SELECT r.run_id, r.attempts, CAST(ceil(t.total / 200.0) AS BIGINT) AS pages_planned,
       coalesce(p.pages_ok, 0) AS pages_ok, coalesce(p.failed_workers, 0) AS failed_workers,
       coalesce(a.apps, 0) AS apps, coalesce(a.apps_ok, 0) AS apps_ok
FROM runs r LEFT JOIN totals t USING (run_id) LEFT JOIN pages p USING (run_id) LEFT JOIN apps a USING (run_id)
