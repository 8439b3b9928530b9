-- Spellings of each state name with row counts and the main spelling.
WITH c AS (
    SELECT lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS norm, state, count(*) AS n
    FROM raw_listings WHERE state IS NOT NULL GROUP BY 1, 2
)
SELECT norm, state, n, CAST(sum(n) OVER (PARTITION BY norm) AS BIGINT) AS n_norm,
       row_number() OVER (PARTITION BY norm ORDER BY n DESC, state) = 1 AS is_main
FROM c
