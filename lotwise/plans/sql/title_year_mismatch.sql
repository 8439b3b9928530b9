-- Per raw model: titles starting with a year, and those disagreeing with the stated year.
WITH r AS (
    SELECT model, CAST(substr(title, 1, 4) AS INTEGER) AS title_year,
           CAST(trunc(TRY_CAST(trim(year) AS DECIMAL(38, 18))) AS INTEGER) AS year_value
    FROM raw_listings
    WHERE regexp_matches(title, '^[0-9]{4} ') AND TRY_CAST(trim(year) AS DECIMAL(38, 18)) IS NOT NULL
)
SELECT model, count(*) AS n_checked, count(*) FILTER (WHERE title_year IS DISTINCT FROM year_value) AS n_mismatch
FROM r GROUP BY model
