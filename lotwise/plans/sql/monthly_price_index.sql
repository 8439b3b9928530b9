-- Per model and month: listings and the mean of each listing's last price that month.
WITH {{sightings}},
l AS (
    SELECT CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model, CAST(date_trunc('month', seen) AS DATE) AS month,
           listing_id, arg_max(p, (seen, -p)) AS p
    FROM sightings WHERE p IS NOT NULL GROUP BY 1, 2, 3
)
SELECT car_model, month, count(*) AS n_listings, avg(CAST(p AS DOUBLE)) AS mean_price FROM l GROUP BY 1, 2
