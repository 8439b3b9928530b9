"""Production tables: price history, current listings and their merge."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import (
    canonical_model,
    impute_installment,
    parse_installment,
    parse_price,
    parse_whole_number,
)
from lotwise.functions.parsing import FACTOR_SCALE, LOAN_MONTHS, MONTHLY_RATE, ntz_literal
from lotwise.schemas import PROD_LISTINGS, PRODUCTION_HISTORY

def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, as an ordering key.

    Built from the calendar fields, so no session time zone is involved.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long"))


def typed_measures(monthly_rate: Decimal = MONTHLY_RATE, months: int = LOAN_MONTHS,
                   factor_scale: int | None = FACTOR_SCALE) -> dict[str, Column]:
    """Typed production measures computed from raw staging text."""
    price = parse_price("price")
    installment = F.when(
        F.col("installment").isNull(), impute_installment(price, monthly_rate, months, factor_scale)
    ).otherwise(parse_installment("installment"))
    year = parse_whole_number("year")
    return {
        "fct_price": price,
        "fct_installment": installment,
        "fct_year": F.when(F.abs(year) < F.lit(2 ** 31), year.cast("int")),
        "fct_mileage": parse_whole_number("mileage"),
    }


def _pick_first(df: DataFrame, keys: list[str], rank: list[Column], out_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``rank`` then by the output columns.

    Done as a ``min`` over a struct, so it aggregates partially before the
    shuffle and a hot key never collects its rows in one task.
    """
    ranked = F.struct(*[r.alias(f"__r{i}") for i, r in enumerate(rank)], *[F.col(c) for c in out_cols])
    picked = df.groupBy(*keys).agg(F.min(ranked).alias("__best"))
    return picked.select(*[F.col(f"__best.{c}").alias(c) for c in out_cols])


def build_production(staging: DataFrame, monthly_rate: Decimal = MONTHLY_RATE, months: int = LOAN_MONTHS,
                     factor_scale: int | None = FACTOR_SCALE, keep_raw_installment: bool = False) -> DataFrame:
    """The production price history from staging rows.

    Repeated observations are dropped on the raw (listing_id, price,
    car_model) text, case-sensitive with NULLs equal; the newest
    ``processing_date`` is kept, ties broken on the smallest output row. The
    model is normalised, price and installment parsed, missing installments
    imputed and year and mileage typed.
    """
    m = typed_measures(monthly_rate, months, factor_scale)
    rows = staging.withColumns({
        "__k_price": F.col("price"),
        "__k_model": F.col("car_model"),
        "dim_car_model": canonical_model("car_model"),
        **m,
        "dim_color": F.col("color"),
        "dim_location": F.col("location"),
        "dim_state": F.col("state"),
        "dim_processing_date": F.to_date("processing_date"),
    })
    cols = [f.name for f in PRODUCTION_HISTORY.fields]
    extra = ["raw_installment"] if keep_raw_installment else []
    rows = rows.withColumn("raw_installment", F.col("installment"))
    out = _pick_first(rows, ["listing_id", "__k_price", "__k_model"], [-micros("processing_date")], cols + extra)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTION_HISTORY.fields], *extra)


def current_listings(staged: DataFrame, run_ts: dt.datetime, fallback: Column | None = None,
                     processing: Column | None = None, per: tuple[str, ...] = ("listing_id",),
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One production row per listing: its newest staged observation, keyed shape.

    ``staged`` holds raw rows with a state. The observation time is
    ``extracted_date``, else ``fallback`` (the run time by default); ties go
    to the newest ``run_date``, then the smallest output row.
    ``dim_processing_date`` is ``processing`` (the run time by default).
    ``per`` names the columns that get one row each, and ``keep`` more columns
    of that row to return.
    """
    ts = ntz_literal(run_ts)
    extracted = F.coalesce(F.col("extracted_date"), fallback if fallback is not None else ts)
    rows = staged.filter(F.col("listing_id").isNotNull()).withColumns({
        "dim_car_model": canonical_model("model"),
        **typed_measures(),
        "dim_variant": F.col("variant"),
        "dim_color": F.col("color"),
        "dim_location": F.col("location"),
        "dim_state": F.col("state"),
        "dim_extracted_date": extracted,
        "dim_processing_date": processing if processing is not None else ts,
    })
    return newest_rows(rows, per, keep)


def newest_rows(rows: DataFrame, per: tuple[str, ...] = ("listing_id",), keep: tuple[str, ...] = ()) -> DataFrame:
    """The newest of the production rows (with their ``run_date``) for each ``per``, ranked as in ``current_listings``."""
    cols = [f.name for f in PROD_LISTINGS.fields]
    run_day = F.datediff(F.col("run_date"), F.lit(dt.date(1970, 1, 1)))
    rank = [-micros("dim_extracted_date"), F.coalesce(-run_day, F.lit(1 << 30))]
    out = _pick_first(rows, list(per), rank, [*cols, *keep])
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PROD_LISTINGS.fields], *keep)


def upsert_current(existing: DataFrame, incoming: DataFrame, ties: str = "incoming") -> DataFrame:
    """Merge incoming current rows into the existing production table.

    A listing only in ``existing`` is kept, one only in ``incoming`` is
    inserted, and one in both takes the incoming row unless that row was
    observed earlier than the existing one. On equal observation times the
    incoming row wins (``ties="incoming"``) or the smaller row, comparing
    columns in order without the processing time (``ties="smallest"``), so
    that merging batches in any order gives one answer. The
    ``merge_action`` column tells ``inserted``, ``updated``, ``kept_newer``
    or ``unchanged``.
    """
    if ties not in ("incoming", "smallest"):
        raise ValueError("ties must be 'incoming' or 'smallest'")
    cols = [f.name for f in PROD_LISTINGS.fields]
    both = (
        existing.select(*cols, F.lit(0).alias("__src"))
        .unionByName(incoming.select(*cols, F.lit(1).alias("__src")))
        .withColumn("__t", F.coalesce(micros("dim_extracted_date"), F.lit(-(1 << 62))))
    )
    if ties == "incoming":
        best = F.max(F.struct(F.col("__t"), F.col("__src"), *[F.col(c) for c in cols]))
    else:
        content = [c for c in cols if c != "dim_processing_date"]
        best = F.min(F.struct((-F.col("__t")).alias("__nt"), *[F.col(c) for c in content],
                              (-F.col("__src")).alias("__ns"), F.col("dim_processing_date"), F.col("__src")))
    merged = both.groupBy("listing_id").agg(
        best.alias("__best"),
        F.max("__src").alias("__has_in"),
        F.min("__src").alias("__has_old_flag"),
    )
    action = (
        F.when(F.col("__has_old_flag") == 1, F.lit("inserted"))
        .when(F.col("__has_in") == 0, F.lit("unchanged"))
        .when(F.col("__best.__src") == 1, F.lit("updated"))
        .otherwise(F.lit("kept_newer"))
    )
    return merged.select(*[F.col(f"__best.{c}").alias(c) for c in cols], action.alias("merge_action"))


def merge_counts(merged: DataFrame) -> DataFrame:
    """Listings per merge action (``inserted``, ``updated``, ``kept_newer``, ``unchanged``)."""
    return merged.groupBy("merge_action").agg(F.count(F.lit(1)).alias("listings"))
