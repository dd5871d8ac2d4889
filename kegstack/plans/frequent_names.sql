-- Names holding at least 0.1% of all served records with a name (exact counts).
WITH pages AS (
  SELECT run_id, attempt, page, translate(body, chr(13) || chr(10), '  ') AS body FROM fetch_pages WHERE status = 200
), items AS (
  SELECT run_id, attempt, page, CASE
           WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN []::JSON[]
           WHEN NOT json_valid(body) THEN [NULL::JSON]
           WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
           WHEN json_type(body) = 'ARRAY'
                AND len(list_filter(from_json(body, '["json"]'), lambda x: json_type(x) <> 'OBJECT')) = 0
             THEN from_json(body, '["json"]')
           ELSE [NULL::JSON]
         END AS arr
  FROM pages
), recs AS (
  SELECT run_id, attempt, page, unnest(arr) AS r FROM items
), raw AS (
  SELECT run_id, attempt, page,
         r ->> 'id' AS id,
         r ->> 'name' AS name,
         r ->> 'brewery_type' AS brewery_type,
         r ->> 'address_1' AS address_1,
         r ->> 'address_2' AS address_2,
         r ->> 'address_3' AS address_3,
         r ->> 'city' AS city,
         r ->> 'state_province' AS state_province,
         r ->> 'postal_code' AS postal_code,
         r ->> 'country' AS country,
         r ->> 'longitude' AS longitude,
         r ->> 'latitude' AS latitude,
         r ->> 'phone' AS phone,
         r ->> 'website_url' AS website_url,
         r ->> 'state' AS state,
         r ->> 'street' AS street
  FROM recs
), n AS (
  SELECT lower(trim(name, ' ')) AS name FROM raw WHERE name IS NOT NULL
), c AS (
  SELECT name, count(*) AS records FROM n GROUP BY name
)
SELECT name, records FROM c WHERE records >= 0.001 * (SELECT count(*) FROM n)
