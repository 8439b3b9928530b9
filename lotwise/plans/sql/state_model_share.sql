-- Each state's model mix and each model's regional spread among current listings.
WITH {{current}},
c AS (SELECT dim_state, dim_car_model, count(*) AS n FROM cur
      WHERE dim_state IS NOT NULL AND dim_car_model IS NOT NULL GROUP BY 1, 2)
SELECT dim_state, dim_car_model, n, n / sum(n) OVER (PARTITION BY dim_state) AS share_of_state,
       n / sum(n) OVER (PARTITION BY dim_car_model) AS share_of_model
FROM c
