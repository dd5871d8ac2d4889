-- Edits per UTC day and normalized op, distinct listings, and edits over an hour late.
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM listing_edits)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
       lower(trim(op, ' ')) AS op,
       count(*) AS edits,
       count(DISTINCT trim(listing_id, ' ')) AS listings,
       count(*) FILTER (WHERE arrived_at > changed_at + INTERVAL 1 HOUR) AS late
FROM e GROUP BY ALL
