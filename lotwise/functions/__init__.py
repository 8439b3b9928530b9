"""Column builders shared by the jobs. Every function returns a ``Column``
and runs inside Spark's generated code; none needs Python on executors."""

from lotwise.functions.parsing import (
    blank_to_null,
    canonical_model,
    coerce_finite_double,
    first_image,
    images_from_json,
    images_to_json,
    impute_installment,
    parse_installment,
    parse_price,
    parse_whole_number,
    processing_day,
)
from lotwise.functions.bands import price_band_index, price_band_label, price_band_count
