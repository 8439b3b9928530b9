-- Staged rows breaking row-level rules, with the sorted rule names.
WITH s AS (
    SELECT *, model AS car_model,
           {{price}} AS p
    FROM raw_listings WHERE state IS NOT NULL
),
r AS (
    SELECT listing_id, car_model, title, price, state, url, extracted_date,
           list_sort(list_filter([
               CASE WHEN listing_id IS NULL THEN 'null_listing_id' END,
               CASE WHEN image[1] IS NULL THEN 'null_listing_image' END,
               CASE WHEN price IS NULL THEN 'null_price' END,
               CASE WHEN url IS NULL THEN 'null_url' END,
               CASE WHEN car_model IS NULL THEN 'null_car_model' END,
               CASE WHEN length(listing_id) > 20 THEN 'long_listing_id' END,
               CASE WHEN length(car_model) > 20 THEN 'long_car_model' END,
               CASE WHEN length(variant) > 20 THEN 'long_variant' END,
               CASE WHEN length(transmission) > 20 THEN 'long_transmission' END,
               CASE WHEN length(color) > 20 THEN 'long_color' END,
               CASE WHEN length(state) > 20 THEN 'long_state' END,
               CASE WHEN length(title) > 80 THEN 'long_title' END,
               CASE WHEN length(location) > 80 THEN 'long_location' END,
               CASE WHEN price IS NOT NULL AND p IS NULL THEN 'bad_price' END], lambda x: x IS NOT NULL)) AS reasons
    FROM s
)
SELECT * FROM r WHERE len(reasons) > 0
