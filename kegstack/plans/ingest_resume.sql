-- Planned pages of each run from the latest attempt that fetched them successfully.
WITH latest AS (
  SELECT run_id, max(attempt) AS attempt FROM meta_replies GROUP BY run_id
), ok AS (
  SELECT m.run_id, m.requested_at, TRY_CAST(json_extract_string(m.body, '$.total') AS BIGINT) AS total
  FROM meta_replies m JOIN latest USING (run_id, attempt) WHERE m.status = 200
), plan AS (
  SELECT run_id, unnest(generate_series(1, CAST(ceil(arg_max(total, requested_at) / 200.0) AS BIGINT))) AS page FROM ok GROUP BY run_id
), best AS (
  SELECT run_id, page, max(attempt) AS attempt, arg_max(body, attempt) AS body FROM fetch_pages WHERE status = 200 GROUP BY run_id, page
)
SELECT p.run_id, CAST(p.page AS INTEGER) AS page, b.attempt, translate(b.body, chr(13) || chr(10), '  ') AS body
FROM plan p JOIN best b ON b.run_id = p.run_id AND b.page = p.page
