-- States ranked by selected 'Myvi' rows with a year, with the largest count.
WITH snap AS (
    SELECT
        CASE WHEN model = 'myvi' THEN 'Myvi' ELSE model END AS car_model,
        CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trim(year) AS DOUBLE) END AS year,
        state
    FROM raw_listings
    WHERE state IS NOT NULL
),
c AS (SELECT state, count(*) AS n FROM snap WHERE car_model = 'Myvi' AND year IS NOT NULL GROUP BY state)
SELECT state, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n DESC, state COLLATE "binary" ASC) AS INTEGER) AS rank_pos,
       CAST(max(n) OVER () AS BIGINT) AS max_count
FROM c
