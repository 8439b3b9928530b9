"""The whole landed history loaded into a warehouse in one restartable run.

The run is named by its time. Every step writes one version of one table, and a
version counts once its job has committed. When a run is started again after a
stop, finished steps are read back and the others are done, so nothing is loaded
twice. Steps work on all run dates at once; none of them loops over days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.parsing import ntz_literal
from lotwise.operators import dashboard, maintenance, market, production, quality, staging
from lotwise.operators.audit import JOB_ORDER
from lotwise.schemas import BATCH_AUDIT, PROD_LISTINGS, RECENT_LISTINGS
from lotwise.sources.warehouse import Warehouse

#: Tables of a run, in the order in which they are written.
STEPS = ("daily_sink", "quarantine", "staging", "production_history", "listing_images", "recent_listings", "snapshot",
         "batch_audit")


def run_name(run_ts: dt.datetime) -> str:
    return f"{run_ts:%Y%m%dT%H%M%S}"


def backfill(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime,
             after_step: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Load all of ``raw`` and return the production history, one row per admitted listing and day.

    The 7-day rule admits a day without a sighting in the 7 days before it. A
    rejected row is a sighting too, so it can keep later ones out without being
    loaded itself. ``after_step`` is called with the name of each finished step.
    """
    run = run_name(run_ts)

    def step(name: str, rows: DataFrame, by_date: bool = False) -> DataFrame:
        path = wh.version_path(name, run)
        if run not in wh.versions(name):
            if by_date:
                # Few files for small days, several tasks for large ones.
                rows.hint("rebalance", F.col("run_date")).write.mode("overwrite").partitionBy("run_date").parquet(path)
            else:
                rows.write.mode("overwrite").parquet(path)
        after_step(name)
        return wh.spark.read.schema(rows.schema).parquet(path)

    seen = raw.withColumn("extracted_date", market.seen_time(raw))
    staged = staging.staged_rows(seen).withColumns({"car_model": F.col("model"), "day": F.to_date("extracted_date")})
    sink = step("daily_sink", staging.sink_shape(seen, run_ts, keep=("run_date",)), by_date=True)
    clean, rejects = quality.split_rejects(staged)
    step("quarantine", rejects.drop("day"))

    admitted = maintenance.recent_dedup_backfill(staged.filter(F.col("listing_id").isNotNull())).select("listing_id", "day")
    loaded = step("staging", staging.load_staging(clean.join(admitted, ["listing_id", "day"], "left_semi"), run_ts, keep=("run_date",)))
    observed = loaded.withColumns({"model": F.col("car_model"), "day": F.to_date("extracted_date")})
    history = step("production_history", production.current_listings(observed, run_ts, per=("listing_id", "day"), keep=("run_date",)))

    step("listing_images", maintenance.listing_images(staged).select("listing_id", "image_url"))
    # One aggregated row.
    last = sink.agg(F.max("run_date")).first()[0] or run_ts.date()
    nothing = wh.spark.createDataFrame([], RECENT_LISTINGS)
    step("recent_listings", maintenance.refresh_registry(nothing, sink, last))
    step("snapshot", dashboard.publish_snapshot(loaded))

    tables = dict(zip(JOB_ORDER, (raw, sink, loaded, history)))
    rows = reduce(DataFrame.unionByName, [df.select("run_date", F.lit(job).alias("job")) for job, df in tables.items()])
    counts = rows.groupBy("run_date").agg(*[F.count_if(F.col("job") == job).alias(job) for job in JOB_ORDER])
    batch = F.concat(F.lit("B"), F.date_format("run_date", "yyyyMMdd"), F.lit("-000-0000"))
    audit = counts.select(batch.alias("batch_id"), F.inline(F.array(*[
        F.struct(F.lit(job).alias("job_name"), ntz_literal(run_ts).alias("processed_time"), F.lit("Success").alias("status"),
                 F.col(job).cast("decimal(18,0)").alias("row_count")) for job in JOB_ORDER])))
    step("batch_audit", audit.select(*BATCH_AUDIT.fieldNames()))
    return history.select(*PROD_LISTINGS.fieldNames())
