-- The twenty listings with the most distinct edits.
WITH e AS (
  SELECT DISTINCT ON (edit_id) edit_id, trim(listing_id, ' ') AS listing_id, changed_at FROM listing_edits
), c AS (
  SELECT listing_id, count(*) AS edits, min(changed_at) AS first_at, max(changed_at) AS last_at FROM e GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY edits DESC, listing_id) AS INTEGER) AS rank, listing_id, edits, first_at, last_at
FROM c QUALIFY rank <= 20
