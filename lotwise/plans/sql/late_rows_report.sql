-- Per landed file: rows, rows scraped before the run date, the largest lag, rows without a scrape time.
SELECT source_file, min(run_date) AS run_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(extracted_date AS DATE) < run_date) AS n_late,
       CAST(coalesce(max(date_diff('day', CAST(extracted_date AS DATE), run_date))
            FILTER (WHERE CAST(extracted_date AS DATE) < run_date), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE extracted_date IS NULL) AS n_no_time
FROM raw_listings
GROUP BY source_file
