"""Versions, comparables, stock, histories and merged records on listings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.operators import comparables, consolidation, history, maintenance, market, staging
from lotwise.operators.ordered import ordered_scan
from lotwise.schemas import PROD_LISTINGS, RAW_CARDS, RAW_LISTINGS

DAY = dt.date(2025, 3, 3)  # a Monday


def raw(spark, rows):
    """Raw rows from dicts; ``day`` counts from DAY, ``at`` is an hour of that day."""
    out = []
    for row in rows:
        day = DAY + dt.timedelta(days=row.get("day", 0))
        values = {"listing_id": "a", "model": "Myvi", "price": "100", "state": "Kelora", "variant": "", "transmission": "", **row,
                  "run_date": row.get("run_date", day), "source_file": "raw/myvi.parquet",
                  "extracted_date": dt.datetime.combine(day, dt.time(row["at"])) if "at" in row else None}
        out.append(tuple(values.get(f.name) for f in RAW_LISTINGS.fields))
    return spark.createDataFrame(out, RAW_LISTINGS)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_scan_carries_known_and_recent_values_over_partitions(spark, partitions):
    pick = random.Random(partitions)
    rows = [(pick.choice("xxxxy") if i % 9 else None, i, pick.choice([None, None, i])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(5)
    got = ordered_scan(df, ["k"], [F.col("at").asc()], carried=[("v", "known")], recent=[("at", "last", 3)], partitions=partitions)
    known, recent, expected = {}, defaultdict(list), set()
    for k, at, v in rows:
        expected.add((k, at, v, known.get(k), tuple(recent[k][-3:])))
        recent[k].append(at)
        if v is not None:
            known[k] = v
    assert {(*row[:4], tuple(row[4])) for row in got.collect()} == expected


def test_versions_follow_read_values_only(spark):
    rows = [
        {"day": 0, "price": "RM 100", "color": None, "variant": "S"},
        {"day": 1, "price": None, "color": "Red", "variant": ""},    # the colour is read for the first time
        {"day": 2, "price": "call", "color": "", "variant": "S"},     # nothing new is read
        {"day": 3, "price": "90", "color": "Red", "variant": "S"},
        {"day": 4, "price": "100", "color": "Red", "variant": "S"},   # a value that returns
        {"day": 4, "price": "100", "color": "Red", "variant": "S"},   # landed twice
        {"day": 5, "price": "80", "run_date": DAY + dt.timedelta(days=5)},
        {"listing_id": "b", "day": 1, "at": 5, "price": "7", "run_date": DAY + dt.timedelta(days=1)},
        {"listing_id": "b", "day": 1, "at": 5, "price": "9", "run_date": DAY + dt.timedelta(days=2)},  # newer file, same time
        {"listing_id": None}, {"listing_id": "c", "state": None},
    ]
    got = sorted(history.listing_versions(market.sightings(staging.staged_rows(raw(spark, rows)))).collect(), key=lambda r: (r.listing_id, r.valid_from))
    day = lambda n, hour=0: dt.datetime.combine(DAY + dt.timedelta(days=n), dt.time(hour))
    assert [(r.listing_id, r.valid_from, r.valid_to, r.is_current, r.fct_price, r.dim_color, r.dim_variant) for r in got] == [
        ("a", day(0), day(1), False, 100, None, "S"), ("a", day(1), day(3), False, 100, "Red", "S"),
        ("a", day(3), day(4), False, 90, "Red", "S"), ("a", day(4), day(5), False, 100, "Red", "S"),
        ("a", day(5), None, True, 80, "Red", "S"), ("b", day(1, 5), None, True, 9, None, None)]


def test_a_listing_with_many_rows_is_scanned_by_several_tasks(spark):
    rows = market.sightings(raw(spark, [{"day": i // 24, "at": i % 24, "price": str(100 + i // 10)} for i in range(2000)]))
    got = history.listing_versions(rows)
    assert got.count() == 200 and got.filter("is_current").count() == 1
    counts = rows.select("listing_id", "seen").repartitionByRange(8, "listing_id", "seen").groupBy(F.spark_partition_id()).count()
    assert counts.count() > 4 and counts.agg(F.max("count")).first()[0] < 1000


def current(spark, rows):
    """Current listings from (id, model, variant, year, mileage, price)."""
    names = ["listing_id", "dim_car_model", "dim_variant", "fct_year", "fct_mileage", "fct_price"]
    decimals = lambda row: [Decimal(v) if i > 3 and v is not None else v for i, v in enumerate(row)]
    found = [dict(zip(names, decimals(row))) for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in PROD_LISTINGS.fields) for r in found], PROD_LISTINGS)


def test_closest_mileages_with_ties(spark):
    rows = [("a", "Myvi", "S", 2020, 100, 50), ("b", "Myvi", "S", 2020, 110, 40), ("c", "Myvi", "S", 2020, 90, 45),
            ("d", "Myvi", "S", 2020, 100, 60), ("e", "Myvi", "S", 2021, 100, 50), ("f", "Myvi", "S", 2020, None, 50)]
    got = comparables.comparable_listings(current(spark, rows), k=2)
    assert {tuple(r) for r in got.collect()} == {
        ("a", 1, "d", 0, -10), ("a", 2, "b", 10, 10), ("b", 1, "a", 10, -10), ("b", 2, "d", 10, -20),
        ("c", 1, "a", 10, -5), ("c", 2, "d", 10, -15), ("d", 1, "a", 0, 10), ("d", 2, "b", 10, 20)}


def test_a_large_group_with_equal_mileages_matches_all_pairs(spark):
    pick = random.Random(1)
    rows = [(f"{pick.getrandbits(40):x}", "Myvi", "S", 2020, pick.choice([0, 0, 0, 5, 7, pick.randint(0, 400)]), i) for i in range(500)]
    expected = {(a[0], rank, b[0], abs(a[4] - b[4]), a[5] - b[5]) for a in rows
                for rank, b in enumerate(sorted((o for o in rows if o is not a), key=lambda o: (abs(a[4] - o[4]), o[0]))[:5], 1)}
    assert {tuple(r) for r in comparables.comparable_listings(current(spark, rows)).collect()} == expected


def test_stock_counts_weeks_without_a_sighting(spark):
    rows = [{"listing_id": "a", "day": 0, "seller": "Person"}, {"listing_id": "a", "day": 16, "seller": "Person"},
            {"listing_id": "b", "day": 6, "seller": "Person"}, {"listing_id": "c", "day": 40}]
    staged = raw(spark, rows)
    life = market.listing_lifecycle(market.sightings(staged))
    got = history.inventory_turnover(life, market.newest_sellers(staged), DAY + dt.timedelta(days=40))
    week = lambda n: DAY + dt.timedelta(days=7 * n)
    assert {tuple(r) for r in got.collect()} == {
        (week(0), "Person", "Kelora", 2, 2, 1, 0.5), (week(1), "Person", "Kelora", 1, 0, 0, 0.0),
        (week(2), "Person", "Kelora", 1, 0, 1, 1.0), (week(5), None, "Kelora", 1, 1, 0, 0.0)}


def test_vehicle_history_spans_its_postings(spark):
    image = {"image": ["one"]}
    rows = [{"listing_id": "b", "day": 0, "price": "900", **image}, {"listing_id": "a", "day": 20, "price": "n/a", **image},
            {"listing_id": "a", "day": 30, "price": "700", **image}, {"listing_id": "z", "day": 3, "price": None}]
    staged = raw(spark, rows)
    groups = maintenance.relisted_groups(maintenance.listing_images(staged))
    got = history.vehicle_histories(market.timed_lifecycle(market.sightings(staged)), groups)
    day = lambda n: DAY + dt.timedelta(days=n)
    assert {tuple(r) for r in got.collect()} == {("a", 2, day(0), day(30), 31, "a", 11, 900, 700), ("z", 1, day(3), day(3), 1, "z", 1, None, None)}


def test_one_vehicle_with_very_many_listings(spark):
    """One image on 3,000 listings, and a chain of 60 that each share an image with the next."""
    rows = [{"listing_id": f"s{i:05}", "image": ["shared", f"own{i}"]} for i in range(3000)]
    rows += [{"listing_id": f"t{i:05}", "image": [f"c{i}", f"c{i + 1}"]} for i in range(60)]
    staged = raw(spark, rows)
    groups = maintenance.relisted_groups(maintenance.listing_images(staged))
    got = history.vehicle_histories(market.timed_lifecycle(market.sightings(staged)), groups)
    assert {(r.vehicle_id, r.n_listings) for r in got.collect()} == {("s00000", 3000), ("t00000", 60)}


def test_elasticity_of_price_drops(spark):
    def gone(rows):
        return spark.createDataFrame([(m, "Kelora", d, Decimal(a), Decimal(b)) for m, d, a, b in rows],
                                     "car_model string, state string, days_listed int, first_price decimal(18,0), last_price decimal(18,0)")
    rows = [("Myvi", 10, 100, 100), ("Myvi", 40, 100, 50), ("Myvi", 20, 0, 5), ("City", 5, 30, 15), ("City", 9, 20, 10)]
    got = {r.car_model: r for r in history.price_elasticity(gone(rows)).collect()}
    assert tuple(got["Myvi"])[2:7] == (2, 1, 0.5, 40.0, 10.0)
    assert got["Myvi"].elasticity == pytest.approx(-2.0)  # half the price, four times the days
    assert tuple(got["City"])[2:] == (2, 2, 0.5, 7.0, None, None)


def test_fields_merge_from_the_newest_that_knows_them(spark):
    details = raw(spark, [
        {"day": 0, "price": "500", "color": "Red", "title": "old", "mileage": "1,000", "url": "https://x/city"},
        {"day": 2, "price": "call", "color": "", "title": "new", "state": None},
        {"listing_id": "b", "day": 0, "title": "detail", "installment": "RM 5/month"}, {"listing_id": None}])
    card = lambda **values: tuple(values.get(f.name) for f in RAW_CARDS.fields)
    at = lambda day: dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time())
    cards = spark.createDataFrame([
        card(listing_id="a", landed_at=at(1), price="450,", mileage="1,200 km", color="no such column"),
        card(listing_id="b", landed_at=at(0), title="card", variant="S"), card(listing_id="c", landed_at=at(5))], RAW_CARDS)
    got = {r.listing_id: r for r in consolidation.consolidate_listings(details, cards).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.model_key, a.title, a.price, a.mileage, a.color, a.state) == ("city", "new", 450, 1200, "Red", "Kelora")
    assert (a.first_seen, a.last_seen, a.n_details, a.n_cards) == (at(0), at(2), 2, 1)
    assert (b.title, b.variant, b.installment, b.model_key) == ("detail", "S", 5, None)
    assert (c.title, c.n_details, c.n_cards) == (None, 0, 1) and set(got) == {"a", "b", "c"}
