-- One keyed production row per listing: its newest staged observation.
WITH {{ranked_rows}}
SELECT listing_id, dim_car_model, title, fct_price, dim_variant, transmission, fct_installment, fct_year, fct_mileage,
       dim_color, dim_location, dim_state, url, dim_extracted_date, dim_processing_date
FROM r WHERE rn = 1
