-- How price drops of gone listings relate to their days listed, per model and state.
WITH {{current}},
{{sightings}},
{{lifecycle}},
g AS (
    SELECT CASE WHEN dim_car_model = 'myvi' THEN 'Myvi' ELSE dim_car_model END AS car_model, dim_state AS state,
           date_diff('day', first_seen, last_seen) + 1 AS d, CAST(last_price AS DOUBLE) / CAST(first_price AS DOUBLE) AS r
    FROM life JOIN cur USING (listing_id)
    WHERE date_diff('day', last_seen, (SELECT max(run_date) FROM raw_listings)) > 7 AND first_price > 0 AND last_price > 0
)
SELECT car_model, state, count(*) AS n_listings, count(*) FILTER (WHERE r < 1) AS n_dropped,
       avg(1 - r) FILTER (WHERE r < 1) AS mean_drop, avg(d) FILTER (WHERE r < 1) AS mean_days_dropped,
       avg(d) FILTER (WHERE r >= 1) AS mean_days_other,
       CASE WHEN min(r) < max(r) THEN
            (avg(ln(d) * ln(r)) - avg(ln(d)) * avg(ln(r))) / (avg(ln(r) * ln(r)) - avg(ln(r)) * avg(ln(r))) END AS elasticity
FROM g GROUP BY car_model, state
