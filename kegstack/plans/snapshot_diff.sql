-- Listings added, removed or changed between the two latest landed runs.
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
), kept AS (
  SELECT r.run_id, r.page, translate(r.body, chr(13) || chr(10), '  ') AS body
  FROM req r JOIN complete USING (run_id)
  WHERE r.status = 200 AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = r.run_id AND b.worker = r.worker)
), run_times AS (
  SELECT m.run_id, min(m.requested_at) AS run_at FROM meta_replies m JOIN latest USING (run_id, attempt) GROUP BY m.run_id
),
items AS (
  SELECT run_id, page, CASE
           WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN []::JSON[]
           WHEN NOT json_valid(body) THEN [NULL::JSON]
           WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
           WHEN json_type(body) = 'ARRAY'
                AND len(list_filter(from_json(body, '["json"]'), lambda x: json_type(x) <> 'OBJECT')) = 0
             THEN from_json(body, '["json"]')
           ELSE [NULL::JSON]
         END AS arr
  FROM kept
), recs AS (
  SELECT run_id, page, unnest(arr) AS r FROM items
), raw AS (
  SELECT run_id, page,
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
),
clean AS (
  SELECT run_id, page, trim(id, ' ') AS id,
         trim(name, ' ') AS name,
         trim(brewery_type, ' ') AS brewery_type,
         trim(address_1, ' ') AS address_1,
         trim(address_2, ' ') AS address_2,
         trim(address_3, ' ') AS address_3,
         trim(city, ' ') AS city,
         trim(state_province, ' ') AS state_province,
         trim(postal_code, ' ') AS postal_code,
         trim(country, ' ') AS country,
         TRY_CAST(trim(longitude, ' ') AS DOUBLE) AS longitude,
         TRY_CAST(trim(latitude, ' ') AS DOUBLE) AS latitude,
         trim(phone, ' ') AS phone,
         trim(website_url, ' ') AS website_url,
         trim(state, ' ') AS state,
         trim(street, ' ') AS street
  FROM raw
), snap AS (
  SELECT * FROM clean WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY name NULLS LAST, brewery_type NULLS LAST, address_1 NULLS LAST, address_2 NULLS LAST, address_3 NULLS LAST, city NULLS LAST, state_province NULLS LAST, postal_code NULLS LAST, country NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, phone NULLS LAST, website_url NULLS LAST, state NULLS LAST, street NULLS LAST) = 1
), two AS (
  SELECT run_id, row_number() OVER (ORDER BY run_at DESC, run_id DESC) AS k FROM run_times WHERE run_id IN (SELECT run_id FROM kept)
), a AS (SELECT * FROM snap WHERE run_id = (SELECT run_id FROM two WHERE k = 2)),
b AS (SELECT * FROM snap WHERE run_id = (SELECT run_id FROM two WHERE k = 1)),
j AS (
  SELECT coalesce(a.id, b.id) AS id, a.id IS NOT NULL AS in_a, b.id IS NOT NULL AS in_b,
         list_filter([CASE WHEN a.name IS NOT DISTINCT FROM b.name THEN NULL ELSE 'name' END, CASE WHEN a.brewery_type IS NOT DISTINCT FROM b.brewery_type THEN NULL ELSE 'brewery_type' END, CASE WHEN a.address_1 IS NOT DISTINCT FROM b.address_1 THEN NULL ELSE 'address_1' END, CASE WHEN a.address_2 IS NOT DISTINCT FROM b.address_2 THEN NULL ELSE 'address_2' END, CASE WHEN a.address_3 IS NOT DISTINCT FROM b.address_3 THEN NULL ELSE 'address_3' END, CASE WHEN a.city IS NOT DISTINCT FROM b.city THEN NULL ELSE 'city' END, CASE WHEN a.state_province IS NOT DISTINCT FROM b.state_province THEN NULL ELSE 'state_province' END, CASE WHEN a.postal_code IS NOT DISTINCT FROM b.postal_code THEN NULL ELSE 'postal_code' END, CASE WHEN a.country IS NOT DISTINCT FROM b.country THEN NULL ELSE 'country' END, CASE WHEN a.longitude IS NOT DISTINCT FROM b.longitude THEN NULL ELSE 'longitude' END, CASE WHEN a.latitude IS NOT DISTINCT FROM b.latitude THEN NULL ELSE 'latitude' END, CASE WHEN a.phone IS NOT DISTINCT FROM b.phone THEN NULL ELSE 'phone' END, CASE WHEN a.website_url IS NOT DISTINCT FROM b.website_url THEN NULL ELSE 'website_url' END, CASE WHEN a.state IS NOT DISTINCT FROM b.state THEN NULL ELSE 'state' END, CASE WHEN a.street IS NOT DISTINCT FROM b.street THEN NULL ELSE 'street' END], lambda x: x IS NOT NULL) AS diff
  FROM a FULL OUTER JOIN b ON a.id = b.id
)
SELECT id, CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_a OR NOT in_b OR len(diff) > 0
