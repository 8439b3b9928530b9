-- Type, non-null count and row count of every raw_listings column, in schema order.
SELECT 'model' AS column_name, 1 AS position, 'string' AS data_type, count(model) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'title' AS column_name, 2 AS position, 'string' AS data_type, count(title) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'year' AS column_name, 3 AS position, 'string' AS data_type, count(year) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'color' AS column_name, 4 AS position, 'string' AS data_type, count(color) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'mileage' AS column_name, 5 AS position, 'string' AS data_type, count(mileage) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'price' AS column_name, 6 AS position, 'string' AS data_type, count(price) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'seller' AS column_name, 7 AS position, 'string' AS data_type, count(seller) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'location' AS column_name, 8 AS position, 'string' AS data_type, count(location) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'state' AS column_name, 9 AS position, 'string' AS data_type, count(state) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'url' AS column_name, 10 AS position, 'string' AS data_type, count(url) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'image' AS column_name, 11 AS position, 'array<string>' AS data_type, count(image) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'listing_id' AS column_name, 12 AS position, 'string' AS data_type, count(listing_id) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'installment' AS column_name, 13 AS position, 'string' AS data_type, count(installment) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'variant' AS column_name, 14 AS position, 'string' AS data_type, count(variant) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'transmission' AS column_name, 15 AS position, 'string' AS data_type, count(transmission) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'source_file' AS column_name, 16 AS position, 'string' AS data_type, count(source_file) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'run_date' AS column_name, 17 AS position, 'date' AS data_type, count(run_date) AS non_null, count(*) AS row_count FROM raw_listings
UNION ALL
SELECT 'extracted_date' AS column_name, 18 AS position, 'timestamp_ntz' AS data_type, count(extracted_date) AS non_null, count(*) AS row_count FROM raw_listings
