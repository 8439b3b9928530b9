"""Explicit schemas of every layer.

Raw values stay strings until the single typing step of the production
layer; timestamps are local wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
DEC = T.DecimalType(18, 0)
IMAGES = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Stored listing-index pages, one row per fetch.
INDEX_PAGES = _schema(
    ("page_id", T.LongType()), ("url", S), ("model_key", S), ("page_number", T.IntegerType()),
    ("fetched_at", TS), ("status", T.IntegerType()), ("html", S),
)

# Stored listing detail pages, one row per fetch.
DETAIL_PAGES = _schema(
    ("page_id", T.LongType()), ("url", S), ("fetched_at", TS), ("status", T.IntegerType()), ("html", S),
)

# Detail-form observation as the scraper produces it (before landing metadata).
RAW_DETAIL_FIELDS = [
    ("model", S), ("title", S), ("year", S), ("color", S), ("mileage", S), ("price", S), ("seller", S),
    ("location", S), ("state", S), ("url", S), ("image", IMAGES), ("listing_id", S), ("installment", S),
    ("variant", S), ("transmission", S),
]

# Landed raw files, detail form.
RAW_LISTINGS = _schema(
    *RAW_DETAIL_FIELDS, ("source_file", S), ("run_date", T.DateType()), ("extracted_date", TS),
)

# Card-form rows as landed in CSV files (image is JSON text).
CARD_FIELDS = [
    ("listing_id", S), ("title", S), ("installment", S), ("year", S), ("variant", S), ("mileage", S),
    ("transmission", S), ("location", S), ("state", S), ("listing_image", S), ("price", S), ("url", S),
    ("image", S),
]
RAW_CARDS = _schema(*CARD_FIELDS, ("source_file", S), ("landed_at", TS))
CARDS_CSV = _schema(*CARD_FIELDS)

# Staging table: observation per load.
STAGING = _schema(
    ("listing_id", S), ("title", S), ("installment", S), ("year", S), ("variant", S), ("mileage", S),
    ("transmission", S), ("color", S), ("location", S), ("state", S), ("listing_image", S), ("price", S),
    ("url", S), ("image", IMAGES), ("car_model", S), ("processing_date", TS), ("extracted_date", TS),
)

# Daily sink: one run date's batch as text columns.
DAILY_SINK = _schema(
    ("listing_id", S), ("car_model", S), ("title", S), ("price", S), ("variant", S), ("transmission", S),
    ("installment", S), ("year", T.IntegerType()), ("mileage", S), ("color", S), ("location", S),
    ("state", S), ("url", S), ("image", S), ("extracted_date", TS),
)

# Staged daily-sink rows (daily sink plus the processing time).
STAGED_SINK = _schema(*[(f.name, f.dataType) for f in DAILY_SINK.fields], ("processing_date", TS))

# Production price history, 12 columns.
PRODUCTION_HISTORY = _schema(
    ("listing_id", S), ("dim_car_model", S), ("fct_price", DEC), ("fct_installment", DEC),
    ("fct_year", T.IntegerType()), ("fct_mileage", DEC), ("dim_color", S), ("dim_location", S),
    ("dim_state", S), ("url", S), ("image", IMAGES), ("dim_processing_date", T.DateType()),
)

# Current production table, one row per listing.
PROD_LISTINGS = _schema(
    ("listing_id", S), ("dim_car_model", S), ("title", S), ("fct_price", DEC), ("dim_variant", S),
    ("transmission", S), ("fct_installment", DEC), ("fct_year", T.IntegerType()), ("fct_mileage", DEC),
    ("dim_color", S), ("dim_location", S), ("dim_state", S), ("url", S), ("dim_extracted_date", TS),
    ("dim_processing_date", TS),
)

# Registry of listings processed in the last days.
RECENT_LISTINGS = _schema(("listing_id", S), ("car_model", S), ("price", DEC), ("extracted_date", T.DateType()))

# Append-only batch audit log.
BATCH_AUDIT = _schema(
    ("batch_id", S), ("job_name", S), ("processed_time", TS), ("status", S), ("row_count", DEC),
)

# Normalised image table.
LISTING_IMAGES = _schema(("listing_id", S), ("image_url", S))

# Dashboard serving snapshot.
SNAPSHOT = _schema(
    ("car_model", S), ("year", T.DoubleType()), ("price", T.DoubleType()), ("variant", S), ("mileage", S),
    ("state", S), ("location", S),
)

TABLE_SCHEMAS = {
    "index_pages": INDEX_PAGES,
    "detail_pages": DETAIL_PAGES,
    "raw_listings": RAW_LISTINGS,
    "raw_cards": RAW_CARDS,
    "recent_listings": RECENT_LISTINGS,
    "batch_audit": BATCH_AUDIT,
    "prod_listings": PROD_LISTINGS,
}
