"""One best-known record per listing from both scraper sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import model_from_url, parse_installment, parse_price, parse_whole_number
from lotwise.functions.parsing import blank_to_null
from lotwise.operators.market import seen_time
from lotwise.operators.production import micros

FIELDS = ("title", "price", "installment", "year", "variant", "mileage", "transmission", "color", "location", "state", "url")


def _observations(rows: DataFrame, seen: Column, source: int) -> DataFrame:
    """Rows with a listing id, typed; what is blank or can't be read is NULL."""
    year = parse_whole_number("year")
    typed = {
        "price": parse_price("price"), "installment": parse_installment("installment"),
        "year": F.when(F.abs(year) < F.lit(2 ** 31), year.cast("int")),
        "mileage": parse_whole_number(F.regexp_replace(F.replace("mileage", F.lit(","), F.lit("")), r" km\z", "")),
    }
    known = [typed[c].alias(c) if c in typed else blank_to_null(c).alias(c) for c in FIELDS]
    return rows.filter(F.col("listing_id").isNotNull()).select("listing_id", seen.alias("seen"), F.lit(source).alias("source"), *known)


def consolidate_listings(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Each listing's fields, every one from the newest observation that knows it.

    ``raw`` has detail-form rows and ``cards`` card-form rows. At equal times a
    detail row counts before a card, then the smallest value. All fields merge
    in one aggregation that starts before the shuffle, so a listing on every
    page is reduced where it is read.
    """
    details = _observations(raw, seen_time(raw), 0)
    seen_cards = _observations(cards.withColumn("color", F.lit(None).cast("string")), F.col("landed_at"), 1)
    rows = details.unionByName(seen_cards).withColumn("__age", -micros("seen"))
    newest = [F.min(F.when(F.col(c).isNotNull(), F.struct("__age", "source", F.col(c).alias("value")))).alias(f"__{c}") for c in FIELDS]
    merged = rows.groupBy("listing_id").agg(
        *newest, F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
        F.count_if(F.col("source") == 0).alias("n_details"), F.count_if(F.col("source") == 1).alias("n_cards"))
    url = F.col("__url.value")
    return merged.select("listing_id", F.when(url.isNotNull(), model_from_url(url)).alias("model_key"),
                         *[F.col(f"__{c}.value").alias(c) for c in FIELDS], "first_seen", "last_seen", "n_details", "n_cards")
