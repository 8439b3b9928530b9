-- The image table rebuilt in full up to the newest run date, without listings that production lacks.
WITH l AS (SELECT max(run_date) AS last_day FROM raw_listings),
i AS (
    SELECT listing_id, run_date, unnest(image) AS image_url FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
held AS (
    SELECT listing_id FROM prod_listings
    UNION
    SELECT listing_id FROM raw_listings, l WHERE run_date = last_day AND state IS NOT NULL
)
SELECT listing_id, image_url, length(image_url) > 255 AS too_long, min(run_date) = any_value(last_day) AS is_new
FROM i, l WHERE image_url IS NOT NULL AND listing_id IN (SELECT listing_id FROM held WHERE listing_id IS NOT NULL)
GROUP BY listing_id, image_url
