-- Listings seen for the first time per day and model.
WITH {{sightings}},
f AS (SELECT listing_id, min(day) AS day FROM sightings GROUP BY listing_id),
m AS (
    SELECT f.listing_id, f.day, min(s.model) AS model
    FROM f JOIN sightings s ON s.listing_id = f.listing_id AND s.day = f.day GROUP BY f.listing_id, f.day
)
SELECT day, CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model, count(*) AS new_listings
FROM m GROUP BY 1, 2
