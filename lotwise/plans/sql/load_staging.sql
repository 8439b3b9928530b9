-- Staging rows of all landed raw files, batch time 2025-07-01 01:00:00.
SELECT listing_id, title, installment, year, variant, mileage, transmission, color, location, state,
       image[1] AS listing_image, price, url, image, model AS car_model,
       TIMESTAMP '2025-07-01 01:00:00' AS processing_date,
       coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted_date
FROM raw_listings
WHERE state IS NOT NULL
