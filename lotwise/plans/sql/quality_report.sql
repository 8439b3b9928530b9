-- Violations of every declared rule on staged rows and on the audit log.
WITH s AS (
    SELECT *, model AS car_model,
           {{price}} AS p
    FROM raw_listings WHERE state IS NOT NULL
),
c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE listing_id IS NULL) AS null_listing_id,
           count(*) FILTER (WHERE image[1] IS NULL) AS null_listing_image,
           count(*) FILTER (WHERE price IS NULL) AS null_price,
           count(*) FILTER (WHERE url IS NULL) AS null_url,
           count(*) FILTER (WHERE car_model IS NULL) AS null_car_model,
           count(*) FILTER (WHERE length(listing_id) > 20) AS long_listing_id,
           count(*) FILTER (WHERE length(car_model) > 20) AS long_car_model,
           count(*) FILTER (WHERE length(variant) > 20) AS long_variant,
           count(*) FILTER (WHERE length(transmission) > 20) AS long_transmission,
           count(*) FILTER (WHERE length(color) > 20) AS long_color,
           count(*) FILTER (WHERE length(state) > 20) AS long_state,
           count(*) FILTER (WHERE length(title) > 80) AS long_title,
           count(*) FILTER (WHERE length(location) > 80) AS long_location,
           count(*) FILTER (WHERE price IS NOT NULL AND p IS NULL) AS bad_price
    FROM s
),
k AS (SELECT count(*) AS keys FROM (SELECT DISTINCT listing_id, extracted_date FROM s)),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Success', 'Failed', 'Pending')) AS bad
      FROM batch_audit)
SELECT 'duplicate_key' AS rule, 'staging' AS checked_table, CAST(c.n - k.keys AS BIGINT) AS violations,
       CAST(c.n AS BIGINT) AS rows_checked FROM c, k
UNION ALL
SELECT rule, 'staging', CAST(violations AS BIGINT), CAST(n AS BIGINT)
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'bad_status', 'batch_audit', CAST(a.bad AS BIGINT), CAST(a.n AS BIGINT) FROM a
