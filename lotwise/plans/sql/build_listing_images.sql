-- Unique (listing, image URL) rows of staged listings, flagging URLs over 255 characters.
WITH p AS (
    SELECT DISTINCT listing_id, unnest(image) AS image_url
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
)
SELECT listing_id, image_url, length(image_url) > 255 AS too_long FROM p WHERE image_url IS NOT NULL
