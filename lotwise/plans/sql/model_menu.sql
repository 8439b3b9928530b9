-- Models in reverse order of first appearance; the earliest is the default.
WITH s AS (
    SELECT CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model,
           coalesce(extracted_date, CAST(run_date AS TIMESTAMP)) AS seen
    FROM raw_listings WHERE state IS NOT NULL
),
f AS (SELECT car_model, min(seen) AS first_seen FROM s WHERE car_model IS NOT NULL GROUP BY car_model),
r AS (SELECT car_model, row_number() OVER (ORDER BY first_seen DESC NULLS LAST, car_model DESC) AS menu_pos,
             count(*) OVER () AS n FROM f)
SELECT car_model, CAST(menu_pos AS INTEGER) AS menu_pos, menu_pos = n AS is_default FROM r
