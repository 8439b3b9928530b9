-- Listing-days admitted by the 7-day rule over the whole landed history.
WITH s AS (
    SELECT listing_id, coalesce(CAST(extracted_date AS DATE), run_date) AS day
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
d AS (SELECT listing_id, day, count(*) AS n_rows FROM s GROUP BY listing_id, day),
l AS (SELECT *, lag(day) OVER (PARTITION BY listing_id ORDER BY day) AS prev FROM d)
SELECT listing_id, day, n_rows FROM l WHERE prev IS NULL OR date_diff('day', prev, day) > 7
