-- Listings linked through shared image URLs, transitively, with the smallest id of their group.
WITH RECURSIVE img AS (
    SELECT DISTINCT listing_id, unnest(image) AS u
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
e AS (
    SELECT DISTINCT a.listing_id AS x, b.listing_id AS y
    FROM img a JOIN img b ON a.u = b.u AND a.listing_id <> b.listing_id
    WHERE a.u IS NOT NULL
),
reach(x, y) AS (
    SELECT x, y FROM e
    UNION
    SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x
)
SELECT x AS listing_id, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x
