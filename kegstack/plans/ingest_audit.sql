-- Requests, successes and failed pages per run attempt and worker.
WITH req AS (
  SELECT DISTINCT ON (run_id, attempt, page) run_id, attempt, page, worker, status FROM fetch_pages
)
SELECT run_id, attempt, worker,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS succeeded,
       list_sort(coalesce(list(page) FILTER (WHERE status IS DISTINCT FROM 200), []::INTEGER[])) AS failed_pages,
       count(*) = count(*) FILTER (WHERE status = 200) AS all_ok
FROM req GROUP BY run_id, attempt, worker
