-- Image rows of staged listings, marked by whether the production table holds their listing.
WITH p AS (
    SELECT DISTINCT listing_id, unnest(image) AS image_url
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
)
SELECT p.listing_id, p.image_url, EXISTS (SELECT 1 FROM prod_listings q WHERE q.listing_id = p.listing_id) AS has_listing
FROM p WHERE image_url IS NOT NULL
