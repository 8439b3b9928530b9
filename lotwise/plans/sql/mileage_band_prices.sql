-- Per model and 20,000 km mileage band of current listings: count and mean price.
WITH {{current}}
SELECT dim_car_model, CAST(floor(fct_mileage / 20000) * 20000 AS BIGINT) AS band_start, count(*) AS n_listings,
       avg(CAST(fct_price AS DOUBLE)) AS mean_price
FROM cur WHERE fct_mileage IS NOT NULL AND fct_mileage >= 0 AND fct_price IS NOT NULL GROUP BY 1, 2
