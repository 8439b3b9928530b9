-- Every staged row numbered within (listing_id, raw model), newest first.
WITH s AS (
    SELECT listing_id, model AS car_model, price, url, title,
           coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted
    FROM raw_listings WHERE state IS NOT NULL
)
SELECT *, CAST(row_number() OVER (PARTITION BY listing_id, car_model
        ORDER BY extracted DESC, price NULLS FIRST, url NULLS FIRST, title NULLS FIRST) AS INTEGER) AS row_num_col
FROM s
