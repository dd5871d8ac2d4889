-- Planned pages of every run attempt that got a record total.
WITH ok AS (
  SELECT run_id, attempt, requested_at,
         TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) AS total
  FROM meta_replies WHERE status = 200
), last_total AS (
  SELECT run_id, attempt, arg_max(total, requested_at) AS total FROM ok GROUP BY run_id, attempt
), pages AS (
  SELECT run_id, attempt, total,
         unnest(generate_series(1, CAST(ceil(total / 200.0) AS BIGINT))) AS page
  FROM last_total WHERE total IS NOT NULL AND total > 0
)
SELECT run_id, attempt, CAST(page AS INTEGER) AS page, CAST((page - 1) % 10 AS INTEGER) AS worker, total
FROM pages
