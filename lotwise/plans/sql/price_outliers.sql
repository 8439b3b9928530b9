-- Current listings more than three standard deviations from their (model, year) mean price.
WITH {{current}},
x AS (SELECT * FROM cur WHERE fct_price IS NOT NULL AND fct_year IS NOT NULL),
g AS (SELECT dim_car_model, fct_year, count(*) AS n, avg(CAST(fct_price AS DOUBLE)) AS group_mean,
             stddev_samp(CAST(fct_price AS DOUBLE)) AS sd
      FROM x GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT x.listing_id, x.dim_car_model, x.fct_year, x.fct_price, g.group_mean,
       (CAST(x.fct_price AS DOUBLE) - g.group_mean) / g.sd AS z
FROM x JOIN g ON x.dim_car_model = g.dim_car_model AND x.fct_year = g.fct_year
WHERE g.sd > 0 AND abs(CAST(x.fct_price AS DOUBLE) - g.group_mean) > 3 * g.sd
