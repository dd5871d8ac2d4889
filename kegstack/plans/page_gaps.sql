-- Planned pages of each run's highest attempt that no attempt fetched with status 200.
WITH latest AS (
  SELECT run_id, max(attempt) AS attempt FROM meta_replies GROUP BY run_id
), ok AS (
  SELECT m.run_id, m.attempt, m.requested_at,
         TRY_CAST(json_extract_string(m.body, '$.total') AS BIGINT) AS total
  FROM meta_replies m JOIN latest USING (run_id, attempt) WHERE m.status = 200
), last_total AS (
  SELECT run_id, arg_max(total, requested_at) AS total FROM ok GROUP BY run_id
), plan AS (
  SELECT run_id, unnest(generate_series(1, CAST(ceil(total / 200.0) AS BIGINT))) AS page
  FROM last_total WHERE total > 0
), seen AS (
  SELECT run_id, page, count(DISTINCT attempt) AS attempts, bool_or(status = 200) AS ok,
         arg_max(status, requested_at) AS last_status
  FROM fetch_pages GROUP BY run_id, page
)
SELECT p.run_id, CAST(p.page AS INTEGER) AS page, coalesce(s.attempts, 0) AS attempts, s.last_status
FROM plan p LEFT JOIN seen s ON s.run_id = p.run_id AND s.page = p.page
WHERE NOT coalesce(s.ok, false)
