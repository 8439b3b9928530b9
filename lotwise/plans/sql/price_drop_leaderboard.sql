-- The 100 listings whose price fell most from first to lowest sighting.
WITH {{sightings}},
{{lifecycle}},
d AS (
    SELECT listing_id, first_price, min_price, CAST(first_price - min_price AS DECIMAL(18, 0)) AS "drop",
           CAST(first_price - min_price AS DOUBLE) / CAST(first_price AS DOUBLE) AS drop_share
    FROM life WHERE first_price IS NOT NULL AND min_price IS NOT NULL AND min_price < first_price
)
SELECT CAST(row_number() OVER (ORDER BY "drop" DESC, listing_id) AS INTEGER) AS rank_pos, *
FROM d ORDER BY "drop" DESC, listing_id LIMIT 100
