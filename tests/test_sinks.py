"""Sources and sinks round-trip; rewriting one day leaves other days alone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lotwise.schemas import RAW_LISTINGS, STAGING
from lotwise.sources.warehouse import Warehouse
from lotwise.plans import jobs


def test_json_export_round_trip(spark, odd_dir):
    out = jobs.export_listings_json(spark, odd_dir)
    ref = jobs.load_staging(spark, odd_dir)
    assert out.exceptAll(ref).count() == 0 and ref.exceptAll(out).count() == 0


def test_cards_csv_job_round_trip(spark, sf_small):
    back = jobs.extract_cards_csv(spark, sf_small)
    ref = jobs.card_rows(spark, sf_small).drop("offer_price")
    assert back.exceptAll(ref).count() == 0 and ref.exceptAll(back).count() == 0


def test_warehouse_tables_append_by_name_and_versions(spark, scratch, sf_small):
    wh = Warehouse(spark, f"{scratch}/wh", database="lotwise_test_wh")
    wh.create_tables(["staging"])
    rows = jobs.load_staging(spark, sf_small)
    wh.append_by_name("staging", rows.select(*reversed(rows.columns)))
    assert wh.table("staging").exceptAll(rows.select(*[f.name for f in STAGING.fields])).count() == 0
    wh.write_version("recent_listings", jobs.raw(spark, sf_small).select(
        "listing_id", F.col("model").alias("car_model"), F.lit(None).cast("decimal(18,0)").alias("price"),
        F.col("run_date").alias("extracted_date")), "2025-01-02")
    assert wh.versions("recent_listings") == ["2025-01-02"]
    assert wh.latest_before("recent_listings", "2025-01-03") == "2025-01-02"
    assert wh.latest_before("recent_listings", "2025-01-02") is None
    wh.drop_tables(["staging"])


def test_side_outputs_and_reports(spark, scratch, sf_small):
    from lotwise.operators import maintenance, production, quality, staging
    from lotwise.plans import publish
    from lotwise.sources.tables import read_table

    raw = jobs.raw(spark, sf_small)
    rep = staging.staging_report(raw).first()
    assert rep.raw_rows == rep.staged_rows + rep.dropped_null_state
    run_date = jobs.latest_run_date(spark, sf_small)
    sink = jobs.load_daily_sink(spark, sf_small, run_date)
    sup = staging.suppression_report(sink, read_table(spark, sf_small, "recent_listings"), run_date).first()
    assert sup.staged_rows == jobs.stage_new_listings(spark, sf_small, run_date).count()
    assert sup.sink_rows == sup.staged_rows + sup.suppressed_rows
    images = maintenance.listing_images(staging.staged_rows(raw)).drop("too_long")
    prod = read_table(spark, sf_small, "prod_listings")
    publish.publish_images(images, prod, scratch, "r1")
    kept = spark.read.parquet(f"{scratch}/listing_images/run=r1").count()
    orphans = spark.read.parquet(f"{scratch}/orphan_images/run=r1").count()
    assert kept + orphans == images.count()
    staged = staging.staged_rows(raw).withColumn("car_model", F.col("model"))
    publish.quarantine(staged, scratch, "r1")
    assert (spark.read.parquet(f"{scratch}/staging_clean/run=r1").count()
            + spark.read.parquet(f"{scratch}/quarantine/run=r1").count()) == staged.count()
    counts = {r.merge_action: r.listings for r in production.merge_counts(production.upsert_current(
        prod, jobs.current_listings(spark, sf_small))).collect()}
    assert sum(counts.values()) == production.upsert_current(prod, jobs.current_listings(spark, sf_small)).count()
    report = quality.quality_report(staged, read_table(spark, sf_small, "batch_audit"))
    blocked = quality.blocking_violations(report).count() > 0
    try:
        publish.checked_publish(staged, read_table(spark, sf_small, "batch_audit"), prod, scratch, "r1")
        published = True
    except ValueError:
        published = False
    assert published is not blocked


def test_record_batch_audit_appends(spark, scratch, sf_small):
    from lotwise.sources.tables import read_table

    log = jobs.record_batch_audit(spark, sf_small, log_dir=scratch)
    before = read_table(spark, sf_small, "batch_audit").count()
    days = jobs.raw(spark, sf_small).select("run_date").distinct().count()
    assert log.count() == before + days
