-- How many staged listings have each number of distinct images, zero included.
WITH l AS (SELECT DISTINCT listing_id FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL),
p AS (
    SELECT DISTINCT listing_id, unnest(image) AS image_url
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
c AS (SELECT listing_id, count(*) AS n FROM p WHERE image_url IS NOT NULL GROUP BY listing_id)
SELECT CAST(coalesce(c.n, 0) AS BIGINT) AS n_images, count(*) AS n_listings
FROM l LEFT JOIN c USING (listing_id) GROUP BY 1
