-- Status-200 requests whose body is not a list of listing records.
WITH req AS (
  SELECT DISTINCT ON (run_id, attempt, page) run_id, attempt, page, worker, translate(body, chr(13) || chr(10), '  ') AS body
  FROM fetch_pages WHERE status = 200
)
SELECT run_id, attempt, page, worker,
       CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
            WHEN json_type(body) = 'OBJECT' THEN NULL
            WHEN json_type(body) = 'ARRAY'
                 AND len(list_filter(from_json(body, '["json"]'), lambda x: json_type(x) <> 'OBJECT')) = 0 THEN NULL
            ELSE 'not_records' END AS reason
FROM req WHERE reason IS NOT NULL
