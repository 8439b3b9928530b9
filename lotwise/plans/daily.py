"""One day end to end, restartable at any step.

Steps for a run date: extract stored pages, land the day's raw partition,
load the daily sink, stage listings not live in the registry, write the
refreshed registry, merge into production, merge the day's images into the
image table and append an audit row per job. Every step writes to a location keyed by the
run date and replaces what a previous attempt left there, and every step
reads only the previous day's versions, so a rerun after a stop gives the
same tables and never duplicates raw, sink or staging rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.patterns import DEFAULT_HOST
from lotwise.operators import audit, extract, maintenance, production, staging
from lotwise.schemas import BATCH_AUDIT, DAILY_SINK, RAW_LISTINGS, STAGED_SINK
from lotwise.session import ensure_checkpoint_dir
from lotwise.sources import files
from lotwise.sources.warehouse import Warehouse


def land_listings(listings: DataFrame, root: str, rejects_root: str, run_date: dt.date) -> None:
    """Land one day's extracted listings as raw files, and the rejected cards among them, tagged, in a side table."""
    files.land_raw_partitions(extract.as_raw_rows(listings), root, run_date)
    files.replace_day(listings.filter(F.col("reject_reason").isNotNull()), rejects_root, run_date)


def _read_day(spark: SparkSession, root: str, schema, run_date: dt.date) -> DataFrame:
    fields = list(schema.fields)
    if "run_date" not in schema.fieldNames():
        fields.append(T.StructField("run_date", T.DateType()))
    full = T.StructType(fields)
    return spark.read.schema(full).option("basePath", root).parquet(root).filter(F.col("run_date") == F.lit(run_date))


def _append_audit(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    rows.select(*BATCH_AUDIT.fieldNames()).write.mode("append").parquet(wh.path("batch_audit"))


def previous_state(wh: Warehouse, name: str, run_date: dt.date, initial: DataFrame) -> DataFrame:
    """The newest version of a table older than ``run_date``, else the initial table."""
    version = wh.latest_before(name, run_date.isoformat())
    return wh.read_version(name, version) if version else initial


def run_day(spark: SparkSession, wh: Warehouse, index_pages: DataFrame, detail_pages: DataFrame,
            registry: DataFrame, prod: DataFrame, run_date: dt.date, run_ts: dt.datetime,
            host: str = DEFAULT_HOST) -> DataFrame:
    """Run every step for ``run_date``; returns the production table after the run."""
    batch = audit.batch_id(run_date)
    raw_root, sink_root, stage_root = wh.path("raw_files"), wh.path("daily_sink"), wh.path("staging_table")

    # Pages are extracted once for the raw partition and the rejected cards.
    ensure_checkpoint_dir(spark)
    listings = extract.detail_listings(index_pages, detail_pages, run_date, host).checkpoint()
    land_listings(listings, raw_root, wh.path("extract_rejects"), run_date)
    landed = files.scan_run_date(spark, raw_root, RAW_LISTINGS, run_date)
    _append_audit(spark, wh, audit.counted_audit(batch, "extract", landed, run_ts))

    # Load the daily sink (text columns) for the day.
    sink = staging.daily_sink_rows(landed, run_date, run_ts)
    files.replace_day(sink, sink_root, run_date)
    sink_rows = _read_day(spark, sink_root, DAILY_SINK, run_date).drop("run_date")
    _append_audit(spark, wh, audit.counted_audit(batch, "load", sink_rows, run_ts))

    # Stage rows whose listing is not live in the previous registry; refresh the registry.
    prev_registry = previous_state(wh, "recent_listings", run_date, registry)
    staged = staging.stage_new_listings(sink_rows, prev_registry, run_date, run_ts)
    files.replace_day(staged, stage_root, run_date)
    wh.write_version("recent_listings", maintenance.refresh_registry(prev_registry, sink_rows, run_date),
                     run_date.isoformat())
    staged_rows = _read_day(spark, stage_root, STAGED_SINK, run_date)
    _append_audit(spark, wh, audit.counted_audit(batch, "transform", staged_rows, run_ts))

    # Merge the day's newest observations into production and its images into the image table.
    prev_prod = previous_state(wh, "current_listings", run_date, prod)
    day_rows = staging.staged_rows(landed)
    merged = production.upsert_current(prev_prod, production.current_listings(day_rows, run_ts)).drop("merge_action")
    wh.write_version("current_listings", merged, run_date.isoformat())
    earlier = spark.read.schema(_with_model_key()).option("basePath", raw_root).parquet(raw_root).filter(F.col("run_date") < F.lit(run_date))
    prev_images = previous_state(wh, "listing_images", run_date, maintenance.listing_images(staging.staged_rows(earlier)))
    wh.write_version("listing_images", maintenance.merge_images(prev_images, maintenance.listing_images(day_rows)), run_date.isoformat())
    result = wh.read_version("current_listings", run_date.isoformat())
    _append_audit(spark, wh, audit.counted_audit(batch, "publish", result, run_ts))
    return result


def _with_model_key():
    return T.StructType([f for f in RAW_LISTINGS.fields if f.name != "run_date"]
                        + [T.StructField("model_key", T.StringType()), T.StructField("run_date", T.DateType())])


def audit_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(BATCH_AUDIT).parquet(wh.path("batch_audit"))
