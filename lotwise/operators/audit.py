"""The append-only batch audit log: recording attempts and reading current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.parsing import ntz_literal
from lotwise.operators.production import micros
from lotwise.operators.quality import ALLOWED_STATUSES
from lotwise.schemas import BATCH_AUDIT

# Load jobs of a batch, in the order they run.
JOB_ORDER = ("extract", "load", "transform", "publish")


def batch_id(run_date: dt.date, shard: int = 0, seq: int = 0) -> str:
    """Batch name ``B<yyyyMMdd>-<shard>-<seq>``."""
    return f"B{run_date:%Y%m%d}-{shard:03d}-{seq:04d}"


def audit_rows(spark: SparkSession, rows: list[tuple[str, str, dt.datetime, str, int | None]]) -> DataFrame:
    """Audit rows ``(batch_id, job_name, processed_time, status, row_count)`` to append."""
    for r in rows:
        if r[3] not in ALLOWED_STATUSES:
            raise ValueError(f"status must be one of {ALLOWED_STATUSES}, got {r[3]!r}")
    df = spark.createDataFrame(rows, "batch_id string, job_name string, processed_time timestamp_ntz, status string, "
                                     "row_count long")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in BATCH_AUDIT.fields])


def counted_audit(batch: str, job: str, rows: DataFrame, processed_time: dt.datetime,
                  status: str = "Success") -> DataFrame:
    """One audit row for a job over ``rows``; the count is taken by Spark, not the driver."""
    counted = rows.agg(F.count(F.lit(1)).alias("row_count"))
    out = counted.select(
        F.lit(batch).alias("batch_id"), F.lit(job).alias("job_name"),
        ntz_literal(processed_time).alias("processed_time"), F.lit(status).alias("status"),
        F.col("row_count").cast("decimal(18,0)"),
    )
    return out


def latest_state(audit: DataFrame) -> DataFrame:
    """Current state of every (batch, job): the latest attempt, with attempts and a status check.

    Ties on time go to the larger row count (NULLs last), then the smaller
    status (NULLs last). One partial aggregation; no window.
    """
    rank = F.struct(
        (-micros("processed_time")).alias("__t"), F.col("row_count").isNull().alias("__rn"),
        (-F.col("row_count")).alias("__rc"), F.col("status").isNull().alias("__sn"),
        "status", "processed_time", "row_count",
    )
    best = audit.groupBy("batch_id", "job_name").agg(F.min(rank).alias("__b"), F.count(F.lit(1)).alias("attempts"))
    valid = F.coalesce(F.col("__b.status").isin(*ALLOWED_STATUSES), F.lit(False))
    return best.select("batch_id", "job_name", "__b.processed_time", "__b.status", "__b.row_count", "attempts",
                       valid.alias("status_valid"))


def run_health(latest: DataFrame) -> DataFrame:
    """Per batch: whether every load job succeeded, else which job stopped it and how."""
    aggs = [F.sum("attempts").alias("attempts")]
    for j in JOB_ORDER:
        aggs.append(F.max(F.when(F.col("job_name") == j, F.lit(True))).alias(f"__has_{j}"))
        aggs.append(F.max(F.when(F.col("job_name") == j, F.col("status"))).alias(f"__st_{j}"))
    per = latest.groupBy("batch_id").agg(*aggs)
    ok = {j: F.coalesce(F.col(f"__has_{j}") & (F.col(f"__st_{j}") == "Success"), F.lit(False)) for j in JOB_ORDER}
    stopped = F.lit(None).cast("string")
    status = F.lit(None).cast("string")
    for j in reversed(JOB_ORDER):
        stopped = F.when(~ok[j], F.lit(j)).otherwise(stopped)
        status = F.when(~ok[j], F.col(f"__st_{j}")).otherwise(status)
    complete = ok[JOB_ORDER[0]]
    for j in JOB_ORDER[1:]:
        complete = complete & ok[j]
    return per.select("batch_id", complete.alias("complete"), stopped.alias("stopped_at"),
                      status.alias("stopped_status"), F.col("attempts").cast("bigint"))
