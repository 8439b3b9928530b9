-- Each listing's fields from both sources, every one from the newest observation that knows it.
WITH o AS (
    SELECT listing_id, coalesce(extracted_date, CAST(run_date AS TIMESTAMP)) AS seen, 0 AS src, title, price, installment,
           year, variant, mileage, transmission, color, location, state, url
    FROM raw_listings WHERE listing_id IS NOT NULL
    UNION ALL
    SELECT listing_id, landed_at, 1, title, price, installment, year, variant, mileage, transmission, NULL, location, state, url
    FROM raw_cards WHERE listing_id IS NOT NULL
),
t AS (
    SELECT listing_id, seen, src, unnest([
        row('title', title, NULL), row('variant', variant, NULL), row('transmission', transmission, NULL),
        row('color', color, NULL), row('location', location, NULL), row('state', state, NULL), row('url', url, NULL),
        row('price', NULL, {{price}}),
        row('installment', NULL, CAST(round(TRY_CAST(trim(replace(replace(replace(installment, 'RM', ''), '/month', ''), ',', ''))
            AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0))),
        row('year', NULL, CAST(round(TRY_CAST(trim(year) AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0))),
        row('mileage', NULL, CAST(round(TRY_CAST(trim(regexp_replace(replace(mileage, ',', ''), ' km$', '')) AS DECIMAL(38, 18)), 0)
            AS DECIMAL(18, 0)))]) AS f
    FROM o
),
k AS (SELECT listing_id, seen, src, f[1] AS field, nullif(f[2], '') AS txt, f[3] AS num FROM t WHERE nullif(f[2], '') IS NOT NULL OR f[3] IS NOT NULL),
b AS (
    SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY listing_id, field ORDER BY seen DESC, src, txt, num) = 1
),
w AS (
    SELECT listing_id, max(txt) FILTER (WHERE field = 'title') AS title, max(num) FILTER (WHERE field = 'price') AS price,
           max(num) FILTER (WHERE field = 'installment') AS installment,
           CAST(max(num) FILTER (WHERE field = 'year') AS INTEGER) AS year, max(txt) FILTER (WHERE field = 'variant') AS variant,
           max(num) FILTER (WHERE field = 'mileage') AS mileage, max(txt) FILTER (WHERE field = 'transmission') AS transmission,
           max(txt) FILTER (WHERE field = 'color') AS color, max(txt) FILTER (WHERE field = 'location') AS location,
           max(txt) FILTER (WHERE field = 'state') AS state, max(txt) FILTER (WHERE field = 'url') AS url
    FROM b GROUP BY listing_id
),
c AS (
    SELECT listing_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) FILTER (WHERE src = 0) AS n_details,
           count(*) FILTER (WHERE src = 1) AS n_cards
    FROM o GROUP BY listing_id
)
SELECT listing_id,
       CASE WHEN url IS NULL THEN NULL WHEN contains(lower(url), 'myvi') THEN 'myvi' WHEN contains(lower(url), 'city') THEN 'city'
            WHEN contains(lower(url), 'vios') THEN 'vios' ELSE 'unknown' END AS model_key,
       title, price, installment, year, variant, mileage, transmission, color, location, state, url, first_seen, last_seen,
       n_details, n_cards
FROM c LEFT JOIN w USING (listing_id)
