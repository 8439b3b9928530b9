-- Listings in stock, added and gone per week, seller type and state, from every week of every listing.
WITH {{sightings}},
{{lifecycle}},
n AS (
    SELECT listing_id, seller, state FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id
            ORDER BY extracted_date DESC NULLS LAST, run_date DESC, seller NULLS FIRST, state NULLS FIRST) = 1
),
g AS (
    SELECT seller, state, CAST(date_trunc('week', first_seen) AS DATE) AS a, CAST(date_trunc('week', last_seen) AS DATE) AS z,
           date_diff('day', last_seen, (SELECT max(run_date) FROM raw_listings)) > 7 AS gone
    FROM life JOIN n USING (listing_id)
),
w AS (SELECT *, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(z AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start FROM g)
SELECT week_start, seller, state, count(*) AS n_stock, count(*) FILTER (WHERE week_start = a) AS n_added,
       count(*) FILTER (WHERE week_start = z AND gone) AS n_gone,
       count(*) FILTER (WHERE week_start = z AND gone) / count(*) AS turnover
FROM w GROUP BY week_start, seller, state
