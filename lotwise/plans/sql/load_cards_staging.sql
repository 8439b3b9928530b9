-- Card-form rows in the staging shape, model 'myvi', batch time 2025-07-01 01:00:00.
SELECT listing_id, title, installment, year, variant, mileage, transmission, CAST(NULL AS VARCHAR) AS color,
       location, state, listing_image, price, url, CAST(json(image) AS VARCHAR[]) AS image, 'myvi' AS car_model,
       TIMESTAMP '2025-07-01 01:00:00' AS processing_date, TIMESTAMP '2025-07-01 01:00:00' AS extracted_date
FROM raw_cards
WHERE state IS NOT NULL
