-- Per model and state: listings gone more than 7 days before the newest run date, days listed.
WITH {{current}},
{{sightings}},
{{lifecycle}},
e AS (SELECT max(run_date) AS end_day FROM raw_listings),
g AS (SELECT l.listing_id, date_diff('day', l.first_seen, l.last_seen) + 1 AS d FROM life l, e
      WHERE date_diff('day', l.last_seen, e.end_day) > 7)
SELECT CASE WHEN c.dim_car_model = 'myvi' THEN 'Myvi' ELSE c.dim_car_model END AS car_model, c.dim_state AS state,
       count(*) AS n_gone, avg(d) AS mean_days, CAST(max(d) AS INTEGER) AS max_days
FROM g JOIN cur c USING (listing_id) GROUP BY 1, 2
