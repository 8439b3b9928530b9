-- The production history: clean rows of the listing-days that the 7-day rule admits, the newest of each.
WITH s AS (
    SELECT *, coalesce(extracted_date, CAST(run_date AS TIMESTAMP)) AS seen, {{price}} AS p
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
d AS (SELECT DISTINCT listing_id, CAST(seen AS DATE) AS day FROM s),
admitted AS (
    SELECT * FROM d QUALIFY coalesce(date_diff('day', lag(day) OVER (PARTITION BY listing_id ORDER BY day), day) > 7, true)
),
clean AS (
    SELECT * FROM s
    WHERE image[1] IS NOT NULL AND p IS NOT NULL AND url IS NOT NULL AND model IS NOT NULL AND length(listing_id) <= 20
          AND length(model) <= 20 AND length(state) <= 20 AND coalesce(length(variant), 0) <= 20
          AND coalesce(length(transmission), 0) <= 20 AND coalesce(length(color), 0) <= 20
          AND coalesce(length(title), 0) <= 80 AND coalesce(length(location), 0) <= 80
),
t AS (
    SELECT c.listing_id, c.run_date, CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS dim_car_model, title, p AS fct_price,
           variant AS dim_variant, transmission,
           CASE WHEN installment IS NULL THEN
                CAST(sign(p) * (((abs(CAST(p AS HUGEINT)) * 5238 + 2476) // 4952 + 50) // 100) AS DECIMAL(18, 0))
                ELSE CAST(round(TRY_CAST(trim(replace(replace(replace(installment, 'RM', ''), '/month', ''), ',', ''))
                     AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) END AS fct_installment,
           CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS INTEGER) AS fct_year,
           CAST(round(TRY_CAST(trim(mileage) AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) AS fct_mileage,
           color AS dim_color, location AS dim_location, state AS dim_state, url, seen AS dim_extracted_date,
           TIMESTAMP '2025-07-01 01:00:00' AS dim_processing_date
    FROM clean c JOIN admitted a ON c.listing_id = a.listing_id AND CAST(c.seen AS DATE) = a.day
)
SELECT * EXCLUDE (run_date) FROM t
QUALIFY row_number() OVER (
    PARTITION BY listing_id, CAST(dim_extracted_date AS DATE)
    ORDER BY dim_extracted_date DESC, run_date DESC, dim_car_model NULLS FIRST, title NULLS FIRST, fct_price NULLS FIRST,
             dim_variant NULLS FIRST, transmission NULLS FIRST, fct_installment NULLS FIRST, fct_year NULLS FIRST,
             fct_mileage NULLS FIRST, dim_color NULLS FIRST, dim_location NULLS FIRST, dim_state NULLS FIRST, url NULLS FIRST) = 1
