-- Dashboard snapshot of the staged rows, year and price as finite doubles.
SELECT
    CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model,
    CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trim(year) AS DOUBLE) END AS year,
    CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
    variant, mileage, state, location
FROM raw_listings
WHERE state IS NOT NULL
