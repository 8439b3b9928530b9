"""Loading history in one run, keeping images up to date, and replacing days, on listings made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.operators import maintenance
from lotwise.plans import jobs
from lotwise.plans.backfill import STEPS, backfill, run_name
from lotwise.schemas import RAW_LISTINGS
from lotwise.sources.warehouse import Warehouse
from tests.test_history import DAY, raw

RUN = dt.datetime(2025, 7, 1, 1)
GOOD = {"url": "https://x/myvi/1", "image": ["i"], "title": "t"}


class Stopped(Exception):
    pass


def contents(wh: Warehouse) -> dict:
    """Rows of every table of the run."""
    return {name: sorted(map(repr, wh.spark.read.parquet(wh.version_path(name, run_name(RUN))).collect())) for name in STEPS}


def test_backfill_admits_clean_rows_by_the_seven_day_rule(spark, scratch):
    rows = raw(spark, [
        {**GOOD, "day": 0, "at": 3, "price": "10"}, {**GOOD, "day": 0, "at": 9, "price": "20"}, {**GOOD, "day": 7, "price": "30"},
        {**GOOD, "day": 15, "price": "40"},
        {**GOOD, "listing_id": "b", "day": 0, "price": "n/a"},   # rejected, but a sighting
        {**GOOD, "listing_id": "b", "day": 7, "price": "50"}, {**GOOD, "listing_id": "b", "day": 20, "price": "60"},
        {**GOOD, "listing_id": "c", "state": None}, {**GOOD, "listing_id": None}])
    wh = Warehouse(spark, f"{scratch}/wh")
    day = lambda n, hour=0: dt.datetime.combine(DAY + dt.timedelta(days=n), dt.time(hour))
    got = backfill(wh, rows, RUN)
    assert {(r.listing_id, r.dim_extracted_date, r.fct_price) for r in got.collect()} == {
        ("a", day(0, 9), 20), ("a", day(15), 40), ("b", day(20), 60)}
    read = lambda name: spark.read.parquet(wh.version_path(name, run_name(RUN)))
    assert {tuple(r.reasons) for r in read("quarantine").collect()} == {("bad_price",), ("null_listing_id",)}
    assert {r.listing_id for r in read("recent_listings").collect()} == {"a", "b"}
    audit = {(r.batch_id[1:9], r.job_name): int(r.row_count) for r in read("batch_audit").collect()}
    first = f"{DAY:%Y%m%d}"
    assert len(audit) == 16 and [audit[first, job] for job in ("extract", "load", "transform", "publish")] == [5, 4, 2, 1]


def test_a_stop_after_any_step_duplicates_nothing(spark, scratch, sf_small):
    rows = jobs.raw(spark, sf_small)
    whole = Warehouse(spark, f"{scratch}/whole")
    expected = sorted(map(repr, backfill(whole, rows, RUN).collect()))
    tables = contents(whole)
    stopped = Warehouse(spark, f"{scratch}/stopped")

    def stop_at(name):
        def after(step):
            if step == name:
                raise Stopped
        return after

    for name in STEPS:
        with pytest.raises(Stopped):
            backfill(stopped, rows, RUN, stop_at(name))
    assert sorted(map(repr, backfill(stopped, rows, RUN).collect())) == expected
    assert contents(stopped) == tables


def test_images_merged_day_by_day_equal_a_full_rebuild(spark, scratch, sf_small):
    rows = jobs.raw(spark, sf_small).filter("state IS NOT NULL")
    days = [r[0] for r in rows.select("run_date").distinct().orderBy("run_date").limit(5).collect()]
    table = maintenance.listing_images(rows.filter(F.col("run_date") == days[0])).select("listing_id", "image_url")
    for day in days[1:]:
        merged = maintenance.merge_images(table, maintenance.listing_images(rows.filter(F.col("run_date") == day)))
        merged.write.parquet(f"{scratch}/images/{day}")
        table = spark.read.parquet(f"{scratch}/images/{day}")
    full = maintenance.listing_images(rows.filter(F.col("run_date") <= days[-1])).select("listing_id", "image_url")
    assert sorted(table.collect()) == sorted(full.collect())


def test_image_refresh_drops_listings_that_left_production(spark):
    pair = "listing_id string, image_url string"
    previous = spark.createDataFrame([("gone", "1"), ("kept", "2"), ("a", "3")], pair)
    day = raw(spark, [{"image": ["3", "4", None]}, {"image": ["4"]}])
    now = maintenance.refresh_images(previous, day, spark.createDataFrame([("kept",)], "listing_id string"))
    assert sorted(map(tuple, now.collect())) == [("a", "3"), ("a", "4"), ("kept", "2")]
    compared = {(r.listing_id, r.image_url): (r.is_new, r.is_gone) for r in maintenance.compare_images(previous, now).collect()}
    assert compared == {("gone", "1"): (False, True), ("kept", "2"): (False, False), ("a", "3"): (False, False), ("a", "4"): (True, False)}


def test_image_job_gives_the_same_version_again(spark, scratch, sf_small):
    first = sorted(jobs.refresh_listing_images(spark, sf_small, warehouse_dir=scratch).collect())
    assert sorted(jobs.refresh_listing_images(spark, sf_small, warehouse_dir=scratch).collect()) == first


def test_load_steps_store_what_they_return(spark, scratch, sf_small):
    for _ in range(2):
        sink = jobs.load_daily_sink(spark, sf_small, warehouse_dir=scratch)
        loaded = jobs.load_staging(spark, sf_small, RUN, scratch)
        built = jobs.build_production(spark, sf_small, RUN, scratch)
        served = jobs.publish_snapshot(spark, sf_small, scratch)
    count = lambda name: spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}").count()
    assert count("daily_sink") == sink.count() > 0 and count("staging") == loaded.count() == served.count() == count("snapshot")
    assert count("production_history") == built.count()
    log = spark.read.parquet(f"{scratch}/batch_audit").collect()
    assert [(r.job_name, r.status, r.row_count) for r in log] == [("load", "Success", sink.count())]


def test_a_catalog_table_shows_its_newest_version_only(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", database="lotwise_test_versions")
    rows = lambda *ids: spark.createDataFrame([(i, "image") for i in ids], "listing_id string, image_url string")
    wh.write_version("listing_images", rows("a"), "2025-01-01")
    wh.create_tables(["listing_images"])
    assert [r[0] for r in wh.table("listing_images").collect()] == ["a"]
    wh.write_version("listing_images", rows("b", "c"), "2025-01-02")
    assert sorted(r[0] for r in wh.table("listing_images").collect()) == ["b", "c"]
    wh.drop_database()
    assert not spark.catalog.databaseExists("lotwise_test_versions") and wh.versions("listing_images") == ["2025-01-01", "2025-01-02"]
