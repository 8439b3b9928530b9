-- Daily-sink rows of the newest run date whose listing has no live registry entry.
WITH d AS (SELECT max(run_date) AS run_date FROM raw_listings),
sink AS (
    SELECT listing_id, model AS car_model, title, price, variant, transmission, installment,
           CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS INTEGER) AS year,
           mileage, color, location, state, url, image[1] AS image,
           coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted_date
    FROM raw_listings
    WHERE state IS NOT NULL AND run_date = (SELECT run_date FROM d)
),
live AS (
    SELECT listing_id FROM recent_listings
    WHERE date_diff('day', extracted_date, (SELECT run_date FROM d)) <= 7
)
SELECT s.*, TIMESTAMP '2025-07-01 01:00:00' AS processing_date
FROM sink s
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.listing_id = s.listing_id)
