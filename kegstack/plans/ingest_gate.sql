-- Status-200 pages of each run's highest attempt from workers with no failed page.
WITH latest AS (
  SELECT run_id, max(attempt) AS attempt FROM fetch_pages GROUP BY run_id
), req AS (
  SELECT DISTINCT ON (f.run_id, f.attempt, f.page) f.run_id, f.attempt, f.page, f.worker, f.status, f.body
  FROM fetch_pages f JOIN latest USING (run_id, attempt)
), bad AS (
  SELECT DISTINCT run_id, worker FROM req WHERE status IS DISTINCT FROM 200
)
SELECT r.run_id, r.page, r.worker, r.body FROM req r
WHERE r.status = 200 AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = r.run_id AND b.worker = r.worker)
