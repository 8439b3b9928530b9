"""Registry, backfill, quality and audit rules on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lotwise.operators import audit, maintenance, quality, staging
from lotwise.plans import jobs
from lotwise.schemas import BATCH_AUDIT, RECENT_LISTINGS

D0 = dt.date(2025, 3, 1)


def _sightings(spark, pairs):
    return spark.createDataFrame([(lid, D0 + dt.timedelta(days=d)) for lid, d in pairs], "listing_id string, day date")


def test_backfill_window_rules(spark):
    rows = _sightings(spark, [("a", 0), ("a", 7), ("b", 0), ("b", 8), ("c", 0), ("c", 3), ("c", 9), ("c", 9)])
    out = {(r.listing_id, (r.day - D0).days): r.n_rows for r in maintenance.recent_dedup_backfill(rows).collect()}
    assert out == {("a", 0): 1, ("b", 0): 1, ("b", 8): 1, ("c", 0): 1}


def test_daily_registry_replay_equals_backfill(spark, odd_dir):
    raw = staging.staged_rows(jobs.raw(spark, odd_dir)).filter(F.col("extracted_date").isNotNull())
    days = sorted(r.d for r in raw.select(F.to_date("extracted_date").alias("d")).distinct().collect())[:25]
    raw = raw.filter(F.to_date("extracted_date").isin(days))
    registry = spark.createDataFrame([], RECENT_LISTINGS)
    admitted = set()
    for day in days:
        day_rows = raw.filter(F.to_date("extracted_date") == F.lit(day)).select(
            "listing_id", F.col("model").alias("car_model"), "price", "extracted_date")
        live = maintenance.registry_status(registry, day).filter("live").select("listing_id")
        fresh = day_rows.filter(F.col("listing_id").isNotNull()).join(live, "listing_id", "left_anti")
        admitted |= {(r.listing_id, day) for r in fresh.select("listing_id").distinct().collect()}
        registry = maintenance.refresh_registry(registry, day_rows, day).checkpoint()
    backfill = maintenance.recent_dedup_backfill(
        raw.filter(F.col("listing_id").isNotNull()).select("listing_id", F.to_date("extracted_date").alias("day")))
    assert admitted == {(r.listing_id, r.day) for r in backfill.collect()}


def test_refresh_keeps_newest_and_expires(spark):
    prev = spark.createDataFrame([("a", "City", Decimal(10), D0), ("b", "Vios", Decimal(20), D0 - dt.timedelta(days=9)),
                                  ("c", "Myvi", Decimal(30), D0)], RECENT_LISTINGS)
    sights = spark.createDataFrame([("a", "myvi", "RM 1,100", dt.datetime(2025, 3, 2, 1)),
                                    ("a", "myvi", "900", dt.datetime(2025, 3, 2, 1)), (None, "x", "1", dt.datetime(2025, 3, 2))],
                                   "listing_id string, car_model string, price string, extracted_date timestamp_ntz")
    out = {r.listing_id: r for r in maintenance.refresh_registry(prev, sights, dt.date(2025, 3, 2)).collect()}
    assert set(out) == {"a", "c"}
    assert out["a"].price == 1100 and out["a"].extracted_date == dt.date(2025, 3, 2) and out["a"].car_model == "myvi"


def test_quality_rules_count_each_violation(spark):
    staged = spark.createDataFrame(
        [("1", "Myvi", "45800", "u", ["i"], dt.datetime(2025, 1, 1)), ("1", "Myvi", "45800", "u", ["i"], dt.datetime(2025, 1, 1)),
         ("2", "Myvi", "ask", "u", None, dt.datetime(2025, 1, 1))],
        "listing_id string, car_model string, price string, url string, image array<string>, extracted_date timestamp_ntz")
    for c in ("variant", "transmission", "color", "state", "title", "location"):
        staged = staged.withColumn(c, F.lit("x"))
    log = spark.createDataFrame([("B1", "load", dt.datetime(2025, 1, 1), "Done", Decimal(1))], BATCH_AUDIT)
    out = {r.rule: r.violations for r in quality.quality_report(staged, log).collect()}
    assert out["duplicate_key"] == 1 and out["null_listing_image"] == 1 and out["bad_status"] == 1
    assert out["bad_price"] == 1 and out["null_price"] == 0
    clean, rejects = quality.split_rejects(staged)
    assert clean.count() + rejects.count() == 3
    assert rejects.first().reasons == ["bad_price", "null_listing_image"]


def test_audit_latest_state_and_health(spark):
    t = dt.datetime(2025, 1, 1, 1)
    log = spark.createDataFrame([
        ("B1", "extract", t, "Failed", None), ("B1", "extract", t + dt.timedelta(minutes=5), "Success", Decimal(5)),
        ("B1", "load", t, "Success", Decimal(5)), ("B1", "transform", t, "success", Decimal(5)),
        ("B2", "extract", t, "Success", Decimal(1)), ("B2", "load", t, "Success", Decimal(1)),
        ("B2", "transform", t, "Success", Decimal(1)), ("B2", "publish", t, "Success", Decimal(1)),
        ("B2", "publish", t, "Success", Decimal(1)),
    ], BATCH_AUDIT)
    latest = {(r.batch_id, r.job_name): r for r in audit.latest_state(log).collect()}
    assert latest[("B1", "extract")].status == "Success" and latest[("B1", "extract")].attempts == 2
    assert latest[("B1", "transform")].status_valid is False
    health = {r.batch_id: r for r in audit.run_health(audit.latest_state(log)).collect()}
    assert (health["B1"].complete, health["B1"].stopped_at, health["B1"].stopped_status) == (False, "transform", "success")
    assert (health["B2"].complete, health["B2"].stopped_at, health["B2"].attempts) == (True, None, 5)


def test_relisted_groups_are_transitive(spark):
    images = spark.createDataFrame([("a", "u1"), ("b", "u1"), ("b", "u2"), ("c", "u2"), ("d", "u3"), ("e", "u4"),
                                    ("e", "u5"), ("f", "u5"), ("g", "u9")], "listing_id string, image_url string")
    out = {r.listing_id: (r.group_id, r.group_size) for r in maintenance.relisted_groups(images).collect()}
    assert out == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}


def test_relisted_groups_long_chain(spark):
    chain = [(f"l{i:03d}", f"u{i}") for i in range(40)] + [(f"l{i + 1:03d}", f"u{i}") for i in range(40)]
    out = maintenance.relisted_groups(spark.createDataFrame(chain, "listing_id string, image_url string"))
    rows = out.collect()
    assert len(rows) == 41 and {r.group_id for r in rows} == {"l000"} and {r.group_size for r in rows} == {41}


def test_stage_new_listings_window_edges(spark):
    run_date = dt.date(2025, 3, 10)
    sink = spark.createDataFrame([(lid,) for lid in ("a", "b", "c", "d", None, "a")], "listing_id string")
    for f in staging.DAILY_SINK.fields:
        if f.name != "listing_id":
            sink = sink.withColumn(f.name, F.lit(None).cast(f.dataType))
    registry = spark.createDataFrame([
        ("a", "Myvi", Decimal(1), run_date - dt.timedelta(days=7)),   # live on the boundary
        ("b", "Myvi", Decimal(1), run_date - dt.timedelta(days=8)),   # expired
        ("c", "Myvi", Decimal(1), run_date + dt.timedelta(days=1)),   # a later date is live
    ], RECENT_LISTINGS)
    out = staging.stage_new_listings(sink, registry, run_date, dt.datetime(2025, 3, 10, 1))
    assert sorted((r.listing_id or "") for r in out.collect()) == ["", "b", "d"]
    report = staging.suppression_report(sink, registry, run_date).first()
    assert (report.sink_rows, report.staged_rows, report.suppressed_rows) == (6, 3, 3)


def test_create_warehouse_tables_job(spark, scratch, sf_small):
    out = {r.table_name: r for r in jobs.create_warehouse_tables(spark, sf_small, warehouse_dir=f"{scratch}/w",
                                                                 drop=True).collect()}
    assert out["raw_listings"].n_rows == jobs.raw(spark, sf_small).count()
    assert out["staging"].n_rows == jobs.load_staging(spark, sf_small).count()
    assert all(out[n].n_rows == 0 for n in out if n not in ("raw_listings", "staging"))
    assert len(out) == 9
