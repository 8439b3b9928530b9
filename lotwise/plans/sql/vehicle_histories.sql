-- Each vehicle over all its postings, linked through shared images.
WITH RECURSIVE img AS (
    SELECT DISTINCT listing_id, unnest(image) AS u
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
link AS (
    SELECT DISTINCT a.listing_id AS x, b.listing_id AS y FROM img a JOIN img b ON a.u = b.u
),
reach(x, y) AS (
    SELECT x, y FROM link
    UNION
    SELECT r.x, l.y FROM reach r JOIN link l ON r.y = l.x
),
{{sightings}},
{{lifecycle}},
v AS (SELECT l.*, coalesce((SELECT min(y) FROM reach WHERE x = l.listing_id), l.listing_id) AS vehicle_id FROM life l),
priced AS (
    SELECT vehicle_id, arg_min(p, (seen, p)) AS first_price, arg_max(p, (seen, -p)) AS last_price
    FROM sightings JOIN v USING (listing_id) WHERE p IS NOT NULL GROUP BY vehicle_id
),
g AS (
    SELECT vehicle_id, count(*) AS n_listings, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
           max(row(first_seen, listing_id)) AS latest
    FROM v GROUP BY vehicle_id
)
SELECT vehicle_id, n_listings, first_seen, last_seen, CAST(date_diff('day', first_seen, last_seen) + 1 AS INTEGER) AS days_total,
       latest[2] AS latest_id, CAST(date_diff('day', latest[1], last_seen) + 1 AS INTEGER) AS days_shown, first_price, last_price
FROM g LEFT JOIN priced USING (vehicle_id)
