-- Registry as of the newest run date from the previous registry and that day's daily-sink sightings.
WITH d AS (SELECT max(run_date) AS run_date FROM raw_listings),
sink AS (
    SELECT listing_id, model AS car_model, price, coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted_date
    FROM raw_listings WHERE state IS NOT NULL AND run_date = (SELECT run_date FROM d)
),
cand AS (
    SELECT listing_id, car_model,
           {{price}} AS price,
           CAST(extracted_date AS DATE) AS day, 0 AS src, extracted_date AS t
    FROM sink WHERE listing_id IS NOT NULL
    UNION ALL
    SELECT listing_id, car_model, price, extracted_date, 1, NULL FROM recent_listings
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id
           ORDER BY day DESC NULLS LAST, src, t DESC NULLS LAST, price DESC NULLS LAST, car_model NULLS FIRST) AS rn
    FROM cand
)
SELECT listing_id, car_model, price, day AS extracted_date
FROM r WHERE rn = 1 AND date_diff('day', day, (SELECT run_date FROM d)) <= 7
