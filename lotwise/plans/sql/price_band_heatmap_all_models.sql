-- Dense state-by-price-band counts for every model: six bands for 'Myvi', ten for the others.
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
sel AS (
    SELECT *, CASE WHEN car_model = 'Myvi' THEN 6 ELSE 10 END AS nb
    FROM snap WHERE car_model IS NOT NULL AND year IS NOT NULL AND state IS NOT NULL
),
banded AS (
    SELECT car_model, state, nb,
           CASE WHEN price IS NULL OR price < 0 THEN NULL ELSE least(greatest(CAST(ceil(price / 10000) AS INTEGER), 1), nb) END AS b
    FROM sel
),
groups AS (SELECT DISTINCT car_model, state, nb FROM banded),
cells AS (SELECT g.car_model, g.state, g.nb, i AS band_idx FROM groups g, range(1, 11) t(i) WHERE i <= g.nb),
counts AS (SELECT car_model, state, b, count(*) AS n FROM banded WHERE b IS NOT NULL GROUP BY ALL)
SELECT c.car_model, c.state AS y_value, CAST(c.band_idx AS INTEGER) AS band_idx,
       CASE WHEN c.band_idx = c.nb THEN ((c.nb - 1) * 10)::VARCHAR || 'k+'
            WHEN c.band_idx = 1 THEN '0-10k'
            ELSE ((c.band_idx - 1) * 10)::VARCHAR || 'k-' || (c.band_idx * 10)::VARCHAR || 'k' END AS price_range,
       CAST(coalesce(k.n, 0) AS BIGINT) AS n
FROM cells c LEFT JOIN counts k ON c.car_model = k.car_model AND c.state = k.state AND c.band_idx = k.b
