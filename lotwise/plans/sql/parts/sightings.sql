sightings AS (
    SELECT listing_id, model, state, run_date, extracted_date,
           coalesce(extracted_date, CAST(run_date AS TIMESTAMP)) AS seen,
           coalesce(CAST(extracted_date AS DATE), run_date) AS day,
           {{price}} AS p
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
)
