-- Per model and variant of current listings: count, priced count, mean price and mileage.
WITH {{current}}
SELECT dim_car_model, dim_variant, count(*) AS n_listings, count(fct_price) AS n_priced,
       avg(CAST(fct_price AS DOUBLE)) AS mean_price, avg(CAST(fct_mileage AS DOUBLE)) AS mean_mileage
FROM cur GROUP BY 1, 2
