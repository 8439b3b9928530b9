-- Daily-sink rows of the newest run date, batch time 2025-07-01 01:00:00.
SELECT listing_id, model AS car_model, title, price, variant, transmission, installment,
       CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS INTEGER) AS year,
       mileage, color, location, state, url, image[1] AS image,
       coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted_date
FROM raw_listings
WHERE state IS NOT NULL AND run_date = (SELECT max(run_date) FROM raw_listings)
