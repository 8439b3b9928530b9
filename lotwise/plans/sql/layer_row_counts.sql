-- Row count of every warehouse layer.
WITH s AS (
    SELECT *, model AS car_model, coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS processing_date,
           {{price}} AS p
    FROM raw_listings
    WHERE state IS NOT NULL
),
t AS (
    SELECT listing_id, price AS k_price, car_model AS k_model, processing_date, installment AS raw_installment,
           CASE WHEN car_model = 'myvi' THEN 'Myvi' ELSE car_model END AS dim_car_model,
           p AS fct_price,
           CASE WHEN installment IS NULL THEN
                CAST(sign(p) * (((abs(CAST(p AS HUGEINT)) * 5238 + 2476) // 4952 + 50) // 100) AS DECIMAL(18, 0))
                ELSE CAST(round(TRY_CAST(trim(replace(replace(replace(installment, 'RM', ''), '/month', ''), ',', ''))
                     AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) END AS fct_installment,
           CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS INTEGER) AS fct_year,
           CAST(round(TRY_CAST(trim(mileage) AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) AS fct_mileage,
           color AS dim_color, location AS dim_location, state AS dim_state, url, image,
           CAST(processing_date AS DATE) AS dim_processing_date
    FROM s
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_id, k_price, k_model
        ORDER BY processing_date DESC, listing_id NULLS FIRST, dim_car_model NULLS FIRST, fct_price NULLS FIRST,
                 fct_installment NULLS FIRST, fct_year NULLS FIRST, fct_mileage NULLS FIRST, dim_color NULLS FIRST,
                 dim_location NULLS FIRST, dim_state NULLS FIRST, url NULLS FIRST, image NULLS FIRST) AS rn
    FROM t
),
prod AS (SELECT * FROM r WHERE rn = 1),
s2 AS (
    SELECT *, coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted,
           {{price}} AS p
    FROM raw_listings
    WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
t2 AS (
    SELECT listing_id, run_date,
           CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS dim_car_model, title, p AS fct_price,
           variant AS dim_variant, transmission,
           CASE WHEN installment IS NULL THEN
                CAST(sign(p) * (((abs(CAST(p AS HUGEINT)) * 5238 + 2476) // 4952 + 50) // 100) AS DECIMAL(18, 0))
                ELSE CAST(round(TRY_CAST(trim(replace(replace(replace(installment, 'RM', ''), '/month', ''), ',', ''))
                     AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) END AS fct_installment,
           CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS INTEGER) AS fct_year,
           CAST(round(TRY_CAST(trim(mileage) AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) AS fct_mileage,
           color AS dim_color, location AS dim_location, state AS dim_state, url,
           extracted AS dim_extracted_date, TIMESTAMP '2025-07-01 01:00:00' AS dim_processing_date
    FROM s2
),
r2 AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_id
        ORDER BY dim_extracted_date DESC, run_date DESC, dim_car_model NULLS FIRST, title NULLS FIRST,
                 fct_price NULLS FIRST, dim_variant NULLS FIRST, transmission NULLS FIRST, fct_installment NULLS FIRST,
                 fct_year NULLS FIRST, fct_mileage NULLS FIRST, dim_color NULLS FIRST, dim_location NULLS FIRST,
                 dim_state NULLS FIRST, url NULLS FIRST) AS rn
    FROM t2
),
cur AS (
SELECT listing_id, dim_car_model, title, fct_price, dim_variant, transmission, fct_installment, fct_year, fct_mileage,
       dim_color, dim_location, dim_state, url, dim_extracted_date, dim_processing_date
FROM r2 WHERE rn = 1
),
img AS (SELECT DISTINCT listing_id, unnest(image) AS u FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL)
SELECT 'raw' AS layer, count(*) AS n FROM raw_listings
UNION ALL SELECT 'staged', count(*) FROM raw_listings WHERE state IS NOT NULL
UNION ALL SELECT 'rejected_state', count(*) FROM raw_listings WHERE state IS NULL
UNION ALL SELECT 'production', count(*) FROM prod
UNION ALL SELECT 'current', count(*) FROM cur
UNION ALL SELECT 'images', count(*) FROM img WHERE u IS NOT NULL
