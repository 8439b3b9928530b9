"""Publishing steps with their side outputs and checks.

Each writer replaces the folder of its run, so a rerun of the same run
leaves one copy; side outputs (orphans, rejects, reports) sit next to the
main output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators import dashboard, maintenance, quality


def publish_snapshot(staging: DataFrame, path: str) -> None:
    """Overwrite the dashboard's serving dataset in full."""
    dashboard.publish_snapshot(staging).write.mode("overwrite").parquet(path)


def publish_images(images: DataFrame, prod: DataFrame, root: str, run: str) -> None:
    """Write the image rows whose listing is in production, and the orphans beside them."""
    survivors, orphans = maintenance.split_orphans(images, prod)
    survivors.write.mode("overwrite").parquet(f"{root}/listing_images/run={run}")
    orphans.write.mode("overwrite").parquet(f"{root}/orphan_images/run={run}")


def quarantine(staged: DataFrame, root: str, run: str) -> None:
    """Write clean staged rows and rejects with their reasons; together they are all staged rows."""
    clean, rejects = quality.split_rejects(staged)
    clean.write.mode("overwrite").parquet(f"{root}/staging_clean/run={run}")
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")


def checked_publish(staged: DataFrame, audit: DataFrame, production: DataFrame, root: str, run: str) -> None:
    """Write the run's quality report, then publish production only if no blocking rule is violated."""
    report = quality.quality_report(staged, audit)
    report.write.mode("overwrite").parquet(f"{root}/quality_report/run={run}")
    written = report.sparkSession.read.parquet(f"{root}/quality_report/run={run}")
    quality.assert_publishable(written)
    production.write.mode("overwrite").parquet(f"{root}/published_production/run={run}")


def append_audit(rows: DataFrame, path: str) -> None:
    """Append audit rows to the log; the log is never rewritten."""
    rows.select("batch_id", "job_name", "processed_time", "status", F.col("row_count").cast("decimal(18,0)")).write.mode(
        "append").parquet(path)
