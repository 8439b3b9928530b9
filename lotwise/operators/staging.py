"""From landed raw rows to the staging, daily-sink and card-staging shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import first_image, images_from_json
from lotwise.functions.parsing import ntz_literal
from lotwise.schemas import DAILY_SINK, STAGED_SINK, STAGING


def _ts(value: dt.datetime) -> Column:
    return ntz_literal(value)


def staged_rows(raw: DataFrame) -> DataFrame:
    """Rows that reach staging: the state is present (``''`` and spaces pass)."""
    return raw.filter(F.col("state").isNotNull())


def rejected_state_rows(raw: DataFrame) -> DataFrame:
    """Rows dropped by staging because the state is missing."""
    return raw.filter(F.col("state").isNull())


def load_staging(raw: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Detail-form raw rows in the staging shape.

    The first image becomes ``listing_image``, ``model`` becomes
    ``car_model`` unchanged, ``seller`` and the landing metadata are dropped,
    ``processing_date`` is the batch time and a missing ``extracted_date``
    falls back to it. Repeated rows stay repeated. ``keep`` names more columns
    to return.
    """
    ts = _ts(run_ts)
    out = staged_rows(raw).withColumns({
        "listing_image": first_image("image"),
        "car_model": F.col("model"),
        "processing_date": ts,
        "extracted_date": F.coalesce(F.col("extracted_date"), ts),
    })
    return out.select(*[F.col(f.name).cast(f.dataType) for f in STAGING.fields], *keep)


def load_cards_staging(cards: DataFrame, run_ts: dt.datetime, model: str = "myvi") -> DataFrame:
    """Card-form rows in the staging shape: constant model, NULL colour, parsed images."""
    ts = _ts(run_ts)
    out = cards.filter(F.col("state").isNotNull()).withColumns({
        "color": F.lit(None).cast("string"),
        "image": images_from_json("image"),
        "car_model": F.lit(model),
        "processing_date": ts,
        "extracted_date": ts,
    })
    return out.select(*[F.col(f.name).cast(f.dataType) for f in STAGING.fields])


def daily_sink_rows(raw: DataFrame, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """One run date's raw rows in the daily-sink shape (text columns, integer year)."""
    return sink_shape(raw.filter(F.col("run_date") == F.lit(run_date)), run_ts)


def sink_shape(raw: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged raw rows of any run date in the daily-sink shape; ``keep`` names more columns to return.

    The first image is kept as text, the year is the text rounded half up to
    an integer, and NULLs stay NULL.
    """
    ts = _ts(run_ts)
    year = F.round(F.trim(F.col("year")).try_cast("decimal(38,18)"), 0)
    out = staged_rows(raw).withColumns({
        "car_model": F.col("model"),
        "image": first_image("image"),
        "year": F.when(F.abs(year) < F.lit(2 ** 31), year.cast("int")),
        "extracted_date": F.coalesce(F.col("extracted_date"), ts),
    })
    return out.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_SINK.fields], *keep)


def require_batch(raw: DataFrame, run_date: dt.date) -> None:
    """Raise when no landed row carries ``run_date``."""
    if raw.filter(F.col("run_date") == F.lit(run_date)).limit(1).count() == 0:
        raise FileNotFoundError(f"no raw batch landed for run date {run_date}")


def live_registry(registry: DataFrame, run_date: dt.date, days: int = 7) -> DataFrame:
    """Registry entries still suppressing sightings on ``run_date``.

    An entry is live while its date is at most ``days`` days before the run
    date; later dates count as live too.
    """
    return registry.filter(F.datediff(F.lit(run_date), F.col("extracted_date")) <= days)


def stage_new_listings(sink: DataFrame, registry: DataFrame, run_date: dt.date, run_ts: dt.datetime,
                       days: int = 7) -> DataFrame:
    """Daily-sink rows whose listing has no live registry entry, with the processing time.

    Listing ids match as exact text; a NULL id never matches, so it is kept.
    """
    live = live_registry(registry, run_date, days).select("listing_id").distinct()
    fresh = sink.join(live, "listing_id", "left_anti")
    out = fresh.withColumn("processing_date", _ts(run_ts))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in STAGED_SINK.fields])


def staging_report(raw: DataFrame) -> DataFrame:
    """One row: raw rows, staged rows and rows dropped for a missing state."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("state").isNotNull()).alias("staged_rows"),
        F.count_if(F.col("state").isNull()).alias("dropped_null_state"),
    )


def suppression_report(sink: DataFrame, registry: DataFrame, run_date: dt.date, days: int = 7) -> DataFrame:
    """One row: daily-sink rows, rows staged and rows the live registry suppressed."""
    live = live_registry(registry, run_date, days).select("listing_id").distinct().withColumn("__live", F.lit(True))
    flagged = sink.join(live, "listing_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("sink_rows"),
        F.count_if(F.col("__live").isNull()).alias("staged_rows"),
        F.count_if(F.col("__live").isNotNull()).alias("suppressed_rows"),
    )


def stringify_columns(rows: DataFrame) -> DataFrame:
    """Every column as text for text-only sinks; NULLs stay NULL, arrays become JSON text."""
    out = []
    for f in rows.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("array", "map", "struct"):
            out.append(F.to_json(c).alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return rows.select(*out)
