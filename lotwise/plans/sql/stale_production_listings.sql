-- Production listings not sighted for more than 7 days before the newest run date.
WITH {{sightings}},
e AS (SELECT max(run_date) AS end_day FROM raw_listings),
l AS (SELECT listing_id, max(day) AS last_seen FROM sightings GROUP BY listing_id)
SELECT q.listing_id, l.last_seen,
       CAST(date_diff('day', coalesce(l.last_seen, CAST(q.dim_extracted_date AS DATE)), e.end_day) AS INTEGER) AS days_unseen
FROM prod_listings q LEFT JOIN l ON l.listing_id = q.listing_id, e
WHERE l.last_seen IS NULL OR date_diff('day', l.last_seen, e.end_day) > 7
