-- The five listings of the same model, variant and year with the closest mileage, from all pairs.
WITH {{current}},
a AS (
    SELECT listing_id, dim_car_model AS m, dim_variant AS v, fct_year AS y, fct_mileage AS km, fct_price AS p FROM cur
    WHERE dim_car_model IS NOT NULL AND dim_variant IS NOT NULL AND fct_year IS NOT NULL AND fct_mileage IS NOT NULL
          AND fct_price IS NOT NULL
),
pairs AS (
    SELECT a.listing_id, b.listing_id AS other_id, CAST(abs(a.km - b.km) AS DECIMAL(18, 0)) AS mileage_gap,
           CAST(a.p - b.p AS DECIMAL(18, 0)) AS price_gap,
           row_number() OVER (PARTITION BY a.listing_id ORDER BY abs(a.km - b.km), b.listing_id) AS n
    FROM a JOIN a b ON a.m = b.m AND a.v = b.v AND a.y = b.y AND a.listing_id <> b.listing_id
)
SELECT listing_id, CAST(n AS INTEGER) AS rank, other_id, mileage_gap, price_gap FROM pairs WHERE n <= 5
