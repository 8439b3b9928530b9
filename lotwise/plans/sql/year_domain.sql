-- Every whole year from the newest to the oldest snapshot year, newest first.
WITH snap AS (
    SELECT CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trim(year) AS DOUBLE) END AS year
    FROM raw_listings WHERE state IS NOT NULL
),
b AS (SELECT CAST(trunc(max(year)) AS INTEGER) AS hi, CAST(trunc(min(year)) AS INTEGER) AS lo FROM snap),
ys AS (SELECT hi, unnest(range(lo, hi + 1)) AS y FROM b WHERE hi IS NOT NULL)
SELECT CAST(y AS INTEGER) AS year, CAST(hi - y + 1 AS INTEGER) AS pos FROM ys
