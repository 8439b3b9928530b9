-- Every change of a listing's asking price, ordered by sighting time then price descending.
WITH {{sightings}},
d AS (SELECT DISTINCT listing_id, seen, p FROM sightings WHERE p IS NOT NULL),
l AS (SELECT *, lag(p) OVER (PARTITION BY listing_id ORDER BY seen, p DESC) AS old_price FROM d)
SELECT listing_id, seen AS changed_at, old_price, p AS new_price, CAST(p - old_price AS DECIMAL(18, 0)) AS change
FROM l WHERE old_price IS NOT NULL AND old_price <> p
