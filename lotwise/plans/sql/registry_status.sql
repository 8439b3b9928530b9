-- Registry entries with their age on the newest registry date and whether they are live.
WITH d AS (SELECT max(extracted_date) AS run_date FROM recent_listings)
SELECT listing_id, extracted_date, CAST(date_diff('day', extracted_date, d.run_date) AS INTEGER) AS age_days,
       coalesce(date_diff('day', extracted_date, d.run_date) <= 7, false) AS live
FROM recent_listings, d
