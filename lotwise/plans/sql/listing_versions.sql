-- Every version of each listing's attributes with the time it was valid.
WITH v AS (
    SELECT listing_id, run_date, coalesce(extracted_date, CAST(run_date AS TIMESTAMP)) AS seen,
           nullif(CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END, '') AS c1, {{price}} AS c2,
           nullif(variant, '') AS c3, nullif(transmission, '') AS c4,
           CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS INTEGER) AS c5,
           CAST(round(TRY_CAST(trim(mileage) AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0)) AS c6,
           nullif(color, '') AS c7, nullif(location, '') AS c8, nullif(state, '') AS c9
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
o AS (
    SELECT * FROM v QUALIFY row_number() OVER (
        PARTITION BY listing_id, seen
        ORDER BY run_date DESC, c1 NULLS FIRST, c2 NULLS FIRST, c3 NULLS FIRST, c4 NULLS FIRST, c5 NULLS FIRST,
                 c6 NULLS FIRST, c7 NULLS FIRST, c8 NULLS FIRST, c9 NULLS FIRST) = 1
),
f AS (
    SELECT listing_id, seen,
           last_value(c1 IGNORE NULLS) OVER w AS dim_car_model, last_value(c2 IGNORE NULLS) OVER w AS fct_price,
           last_value(c3 IGNORE NULLS) OVER w AS dim_variant, last_value(c4 IGNORE NULLS) OVER w AS transmission,
           last_value(c5 IGNORE NULLS) OVER w AS fct_year, last_value(c6 IGNORE NULLS) OVER w AS fct_mileage,
           last_value(c7 IGNORE NULLS) OVER w AS dim_color, last_value(c8 IGNORE NULLS) OVER w AS dim_location,
           last_value(c9 IGNORE NULLS) OVER w AS dim_state
    FROM o WINDOW w AS (PARTITION BY listing_id ORDER BY seen ROWS UNBOUNDED PRECEDING)
),
p AS (
    SELECT *, row(dim_car_model, fct_price, dim_variant, transmission, fct_year, fct_mileage, dim_color, dim_location, dim_state) AS now
    FROM f
),
b AS (
    SELECT * FROM p WINDOW w AS (PARTITION BY listing_id ORDER BY seen)
    QUALIFY row_number() OVER w = 1 OR now IS DISTINCT FROM lag(now) OVER w
),
e AS (SELECT *, lead(seen) OVER (PARTITION BY listing_id ORDER BY seen) AS valid_to FROM b)
SELECT listing_id, seen AS valid_from, valid_to, valid_to IS NULL AS is_current, dim_car_model, fct_price, dim_variant,
       transmission, fct_year, fct_mileage, dim_color, dim_location, dim_state
FROM e
