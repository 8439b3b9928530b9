-- Per model and manufacturing year of current listings: count, mean, lowest and highest price.
WITH {{current}}
SELECT dim_car_model, fct_year, count(*) AS n_listings, avg(CAST(fct_price AS DOUBLE)) AS mean_price,
       min(fct_price) AS min_price, max(fct_price) AS max_price
FROM cur WHERE fct_year IS NOT NULL AND fct_price IS NOT NULL GROUP BY 1, 2
