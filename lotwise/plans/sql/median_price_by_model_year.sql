-- Exact median price per model, manufacturing year and state of current listings.
WITH {{current}}
SELECT dim_car_model, fct_year, dim_state, count(*) AS n_listings, median(CAST(fct_price AS DOUBLE)) AS median_price
FROM cur WHERE fct_price IS NOT NULL AND fct_year IS NOT NULL AND dim_state IS NOT NULL GROUP BY 1, 2, 3
