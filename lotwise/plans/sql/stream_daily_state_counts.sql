-- Rows and distinct listings per run date and exact state text.
SELECT run_date, state, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings
FROM raw_listings WHERE state IS NOT NULL GROUP BY run_date, state
