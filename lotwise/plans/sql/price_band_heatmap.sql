-- Dense state-by-price-band counts for model 'Myvi' (six bands), all years.
WITH snap AS (
    SELECT
        CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model,
        CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trim(year) AS DOUBLE) END AS year,
        CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
        state
    FROM raw_listings
    WHERE state IS NOT NULL
),
sel AS (SELECT * FROM snap WHERE car_model = 'Myvi' AND year IS NOT NULL),
bands AS (
    SELECT i AS band_idx,
           CASE WHEN i = 6 THEN '50k+' WHEN i = 1 THEN '0-10k' ELSE ((i - 1) * 10)::VARCHAR || 'k-' || (i * 10)::VARCHAR || 'k' END AS price_range
    FROM range(1, 7) t(i)
),
banded AS (
    SELECT state, CASE WHEN price IS NULL OR price < 0 THEN NULL ELSE least(greatest(CAST(ceil(price / 10000) AS INTEGER), 1), 6) END AS b
    FROM sel WHERE state IS NOT NULL
),
groups AS (SELECT DISTINCT state FROM banded)
SELECT g.state AS y_value, CAST(bd.band_idx AS INTEGER) AS band_idx, bd.price_range,
       CAST((SELECT count(*) FROM banded x WHERE x.state = g.state AND x.b = bd.band_idx) AS BIGINT) AS n
FROM groups g, bands bd
