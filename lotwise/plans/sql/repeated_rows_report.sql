-- Per landed file: rows, distinct rows over all columns, and exact repeats.
SELECT source_file, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(c) - count(*) AS BIGINT) AS n_repeated
FROM (SELECT *, count(*) AS c FROM raw_listings GROUP BY ALL) t
GROUP BY source_file
