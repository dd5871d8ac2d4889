-- The clean listing table with the newest edit per listing merged in.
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
),
silver AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, brewery_type NULLS LAST, address_1 NULLS LAST, address_2 NULLS LAST, address_3 NULLS LAST, city NULLS LAST, state_province NULLS LAST, postal_code NULLS LAST, country NULLS LAST, longitude NULLS LAST, latitude NULLS LAST, phone NULLS LAST, website_url NULLS LAST, state NULLS LAST, street NULLS LAST) = 1
), e AS (
  SELECT DISTINCT ON (edit_id) edit_id, trim(listing_id, ' ') AS lid, lower(trim(op, ' ')) AS op, changed_at,
         name,
         brewery_type,
         address_1,
         address_2,
         city,
         state_province,
         postal_code,
         country,
         longitude,
         latitude,
         phone,
         website_url
  FROM listing_edits
), w AS (
  SELECT lid, op, trim(name, ' ') AS e_name, trim(brewery_type, ' ') AS e_brewery_type, trim(address_1, ' ') AS e_address_1, trim(address_2, ' ') AS e_address_2, trim(city, ' ') AS e_city, trim(state_province, ' ') AS e_state_province, trim(postal_code, ' ') AS e_postal_code, trim(country, ' ') AS e_country, TRY_CAST(trim(longitude, ' ') AS DOUBLE) AS e_longitude, TRY_CAST(trim(latitude, ' ') AS DOUBLE) AS e_latitude, trim(phone, ' ') AS e_phone, trim(website_url, ' ') AS e_website_url
  FROM e WHERE op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY lid ORDER BY changed_at DESC, edit_id DESC) = 1
)
SELECT coalesce(s.id, w.lid) AS id,
       CASE WHEN w.op = 'upsert' THEN w.e_name ELSE s.name END AS name,
       CASE WHEN w.op = 'upsert' THEN w.e_brewery_type ELSE s.brewery_type END AS brewery_type,
       CASE WHEN w.op = 'upsert' THEN w.e_address_1 ELSE s.address_1 END AS address_1,
       CASE WHEN w.op = 'upsert' THEN w.e_address_2 ELSE s.address_2 END AS address_2,
       s.address_3,
       CASE WHEN w.op = 'upsert' THEN w.e_city ELSE s.city END AS city,
       CASE WHEN w.op = 'upsert' THEN w.e_state_province ELSE s.state_province END AS state_province,
       CASE WHEN w.op = 'upsert' THEN w.e_postal_code ELSE s.postal_code END AS postal_code,
       CASE WHEN w.op = 'upsert' THEN w.e_country ELSE s.country END AS country,
       CASE WHEN w.op = 'upsert' THEN w.e_longitude ELSE s.longitude END AS longitude,
       CASE WHEN w.op = 'upsert' THEN w.e_latitude ELSE s.latitude END AS latitude,
       CASE WHEN w.op = 'upsert' THEN w.e_phone ELSE s.phone END AS phone,
       CASE WHEN w.op = 'upsert' THEN w.e_website_url ELSE s.website_url END AS website_url,
       s.state,
       s.street
FROM silver s FULL OUTER JOIN w ON s.id = w.lid
WHERE w.op IS NULL OR w.op <> 'delete'
