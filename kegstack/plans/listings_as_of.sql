-- Each listing's latest state over the whole change feed.
WITH e AS (
  SELECT DISTINCT ON (edit_id) *, trim(listing_id, ' ') AS lid, lower(trim(op, ' ')) AS nop FROM listing_edits
), w AS (
  SELECT * FROM e WHERE nop IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY lid ORDER BY changed_at DESC, edit_id DESC) = 1
)
SELECT lid AS listing_id, edit_id, changed_at, name, brewery_type, city, country, phone, website_url
FROM w WHERE nop = 'upsert'
