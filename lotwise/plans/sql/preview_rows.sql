-- The first five staged rows in a stable order.
WITH s AS (
    SELECT listing_id, model, price, state, url, extracted_date FROM raw_listings WHERE state IS NOT NULL
    ORDER BY listing_id NULLS FIRST, extracted_date NULLS FIRST, price NULLS FIRST, url NULLS FIRST,
             model NULLS FIRST, state NULLS FIRST
    LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY listing_id NULLS FIRST, extracted_date NULLS FIRST, price NULLS FIRST,
            url NULLS FIRST, model NULLS FIRST, state NULLS FIRST) AS INTEGER) AS pos, *
FROM s
