-- Pages each run lands: planned pages of the highest attempt, workers with a failed page dropped.
WITH latest AS (
  SELECT run_id, max(attempt) AS attempt FROM meta_replies GROUP BY run_id
), ok AS (
  SELECT m.run_id, m.attempt, m.requested_at, TRY_CAST(json_extract_string(m.body, '$.total') AS BIGINT) AS total
  FROM meta_replies m JOIN latest USING (run_id, attempt) WHERE m.status = 200
), sizes AS (
  SELECT run_id, attempt, CAST(ceil(arg_max(total, requested_at) / 200.0) AS BIGINT) AS pages FROM ok GROUP BY run_id, attempt
), req AS (
  SELECT DISTINCT ON (f.run_id, f.attempt, f.page) f.run_id, f.attempt, f.page, f.worker, f.status, f.body
  FROM fetch_pages f JOIN sizes s USING (run_id, attempt) WHERE f.page BETWEEN 1 AND s.pages
), complete AS (
  SELECT s.run_id FROM sizes s LEFT JOIN (SELECT run_id, count(*) AS n FROM req GROUP BY run_id) c USING (run_id)
  WHERE s.pages IS NOT NULL AND coalesce(c.n, 0) = s.pages
), bad AS (
  SELECT DISTINCT run_id, worker FROM req WHERE status IS DISTINCT FROM 200
)
SELECT r.run_id, r.page, r.worker, translate(r.body, chr(13) || chr(10), '  ') AS body
FROM req r JOIN complete USING (run_id)
WHERE r.status = 200 AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = r.run_id AND b.worker = r.worker)
