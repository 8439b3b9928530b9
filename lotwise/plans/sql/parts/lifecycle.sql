life AS (
    SELECT listing_id, CAST(min(seen) AS DATE) AS first_seen, CAST(max(seen) AS DATE) AS last_seen,
           count(*) AS n_sightings, count(DISTINCT CAST(seen AS DATE)) AS n_days,
           arg_min(p, (seen, p)) FILTER (WHERE p IS NOT NULL) AS first_price,
           arg_max(p, (seen, -p)) FILTER (WHERE p IS NOT NULL) AS last_price,
           min(p) AS min_price
    FROM sightings GROUP BY listing_id
)
