-- Distinct listings and rows per state and Monday-started week.
WITH {{sightings}}
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, state, count(DISTINCT listing_id) AS n_listings,
       count(*) AS n_rows
FROM sightings GROUP BY 1, 2
