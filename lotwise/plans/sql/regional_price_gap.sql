-- State-versus-national mean price per manufacturing year for model 'Myvi', all years, min_sample 5.
WITH snap AS (
    SELECT
        CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model,
        CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trim(year) AS DOUBLE) END AS year,
        CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
        state
    FROM raw_listings
    WHERE state IS NOT NULL
),
sel AS (SELECT * FROM snap WHERE car_model = 'Myvi' AND year IS NOT NULL),
nat AS (SELECT year, avg(price) AS national_mean FROM sel GROUP BY year),
grp AS (
    SELECT state, year, avg(price) AS mean_price, count(price) AS n_prices, stddev_samp(price) AS std_price
    FROM sel WHERE state IS NOT NULL GROUP BY state, year HAVING count(price) >= 5
)
SELECT g.state, CAST(trunc(g.year) AS INTEGER) AS year, g.mean_price, g.n_prices, g.std_price, n.national_mean,
       g.mean_price - n.national_mean AS price_diff
FROM grp g JOIN nat n ON g.year = n.year
