-- Listings with two or more distinct edits at the same instant.
WITH e AS (
  SELECT DISTINCT ON (edit_id) edit_id, trim(listing_id, ' ') AS listing_id, changed_at, lower(trim(op, ' ')) AS op,
         name, brewery_type, address_1, address_2, city, state_province, postal_code, country, longitude, latitude, phone, website_url
  FROM listing_edits
)
SELECT listing_id, changed_at, list_sort(list(edit_id)) AS edit_ids,
       count(DISTINCT row(op, name, brewery_type, address_1, address_2, city, state_province, postal_code, country,
                          longitude, latitude, phone, website_url)) = 1 AS same_content
FROM e GROUP BY listing_id, changed_at HAVING count(*) >= 2
