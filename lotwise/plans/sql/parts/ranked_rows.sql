s AS (
    SELECT *, coalesce(extracted_date, TIMESTAMP '2025-07-01 01:00:00') AS extracted,
           {{price}} AS p
    FROM raw_listings
    WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
t AS (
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
    FROM s
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_id
        ORDER BY dim_extracted_date DESC, run_date DESC, dim_car_model NULLS FIRST, title NULLS FIRST,
                 fct_price NULLS FIRST, dim_variant NULLS FIRST, transmission NULLS FIRST, fct_installment NULLS FIRST,
                 fct_year NULLS FIRST, fct_mileage NULLS FIRST, dim_color NULLS FIRST, dim_location NULLS FIRST,
                 dim_state NULLS FIRST, url NULLS FIRST) AS rn
    FROM t
)
