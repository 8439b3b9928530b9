"""Streams equal their batch forms and survive restarts; a daily rerun changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from lotwise.operators import production, staging
from lotwise.plans import jobs
from lotwise.plans.daily import audit_log, run_day
from lotwise.schemas import STAGING
from lotwise.sources.tables import read_table
from lotwise.sources.warehouse import Warehouse


def _landed_files(spark, base, scratch):
    """Raw rows split into one folder of files per run date, as a landing area."""
    src = f"{scratch}/landing"
    jobs.raw(spark, base).repartition(4, "run_date").write.partitionBy("run_date").parquet(src)
    return src


def test_daily_run_rerun_is_idempotent(spark, scratch, sf_small):
    index, detail = read_table(spark, sf_small, "index_pages"), read_table(spark, sf_small, "detail_pages")
    registry, prod = read_table(spark, sf_small, "recent_listings"), read_table(spark, sf_small, "prod_listings")
    run_date = jobs.latest_crawl_date(spark, sf_small)
    wh = Warehouse(spark, f"{scratch}/wh")
    ts = dt.datetime(2025, 7, 1, 1)
    first = run_day(spark, wh, index, detail, registry, prod, run_date, ts)
    rows1 = sorted(first.collect())
    raw1 = spark.read.parquet(wh.path("raw_files")).count()
    sink1 = spark.read.parquet(wh.path("daily_sink")).count()
    stage1 = spark.read.parquet(wh.path("staging_table")).count()
    again = run_day(spark, wh, index, detail, registry, prod, run_date, ts)
    assert sorted(again.collect()) == rows1
    assert spark.read.parquet(wh.path("raw_files")).count() == raw1
    assert spark.read.parquet(wh.path("daily_sink")).count() == sink1
    assert spark.read.parquet(wh.path("staging_table")).count() == stage1
    log = audit_log(spark, wh)
    assert log.count() == 8 and set(r.job_name for r in log.collect()) == {"extract", "load", "transform", "publish"}
    expected = production.upsert_current(prod, production.current_listings(
        staging.staged_rows(jobs.extract.as_raw_rows(jobs.extract.detail_listings(index, detail, run_date))), ts)).drop("merge_action")
    assert again.exceptAll(expected).count() == 0 and expected.count() == again.count()


@pytest.mark.parametrize("n_files", [1, 4])
def test_stream_reads_a_table_stored_as_a_folder(spark, scratch, odd_dir, n_files):
    jobs.raw(spark, odd_dir).repartition(n_files).write.parquet(f"{scratch}/raw_listings.parquet")
    assert jobs.stream_ingest_staging(spark, scratch).count() == jobs.load_staging(spark, odd_dir).count() > 0


def test_daily_run_stop_mid_way_then_rerun(spark, scratch, sf_small, monkeypatch):
    from lotwise.plans import daily

    index, detail = read_table(spark, sf_small, "index_pages"), read_table(spark, sf_small, "detail_pages")
    registry, prod = read_table(spark, sf_small, "recent_listings"), read_table(spark, sf_small, "prod_listings")
    run_date = jobs.latest_crawl_date(spark, sf_small)
    ts = dt.datetime(2025, 7, 1, 1)
    clean = Warehouse(spark, f"{scratch}/clean")
    expected = sorted(run_day(spark, clean, index, detail, registry, prod, run_date, ts).collect())

    broken = Warehouse(spark, f"{scratch}/broken")
    real = daily.maintenance.refresh_registry

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily.maintenance, "refresh_registry", fail)
    try:
        run_day(spark, broken, index, detail, registry, prod, run_date, ts)
    except RuntimeError:
        pass
    monkeypatch.setattr(daily.maintenance, "refresh_registry", real)
    got = sorted(run_day(spark, broken, index, detail, registry, prod, run_date, ts).collect())
    assert got == expected
    for table in ("raw_files", "daily_sink", "staging_table"):
        assert spark.read.parquet(broken.path(table)).count() == spark.read.parquet(clean.path(table)).count()
    for name in ("recent_listings", "listing_images"):
        a, b = broken.read_version(name, run_date.isoformat()), clean.read_version(name, run_date.isoformat())
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
