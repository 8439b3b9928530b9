"""Loading and production rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.operators import production, staging
from lotwise.plans import jobs
from lotwise.schemas import RAW_LISTINGS


def _raw(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in RAW_LISTINGS.fields}
        d.update(r)
        d.setdefault("run_date", dt.date(2025, 1, 1))
        d["run_date"] = d["run_date"] or dt.date(2025, 1, 1)
        full.append(tuple(d[f.name] for f in RAW_LISTINGS.fields))
    return spark.createDataFrame(full, RAW_LISTINGS)


RUN_TS = dt.datetime(2025, 2, 1)


def test_staging_keeps_blank_state_drops_null(spark):
    raw = _raw(spark, [{"state": None, "listing_id": "1"}, {"state": "", "listing_id": "2"},
                       {"state": " ", "listing_id": "3", "image": []}])
    out = staging.load_staging(raw, RUN_TS).orderBy("listing_id").collect()
    assert [r.listing_id for r in out] == ["2", "3"]
    assert out[1].listing_image is None
    assert out[0].processing_date == RUN_TS and out[0].extracted_date == RUN_TS


def test_dedup_compares_raw_text(spark):
    t0 = dt.datetime(2025, 1, 1)
    raw = _raw(spark, [{"state": "A", "listing_id": "1", "price": "45800", "model": "Myvi", "extracted_date": t0},
                       {"state": "A", "listing_id": "1", "price": "45800", "model": "Myvi", "extracted_date": t0},
                       {"state": "A", "listing_id": "1", "price": "45,800", "model": "Myvi", "extracted_date": t0}])
    rows = staging.load_staging(raw, RUN_TS).withColumn("processing_date", F.col("extracted_date"))
    out = production.build_production(rows).collect()
    assert len(out) == 2
    assert {r.fct_price for r in out} == {45800}


def test_installment_rules(spark):
    raw = _raw(spark, [
        {"state": "A", "listing_id": "1", "price": "45800"},
        {"state": "A", "listing_id": "2", "price": "25,100"},
        {"state": "A", "listing_id": "3", "price": "25100", "installment": "n/a"},
        {"state": "A", "listing_id": "4", "price": "RM 45,800", "installment": "RM 1,050/month"},
        {"state": "A", "listing_id": "5", "price": "Call for price"},
    ])
    out = {r.listing_id: r for r in production.build_production(staging.load_staging(raw, RUN_TS)).collect()}
    assert out["1"].fct_installment == 484
    assert out["2"].fct_installment == 266
    assert out["3"].fct_installment is None
    assert out["4"].fct_installment == 1050 and out["4"].fct_price == 45800
    assert out["5"].fct_price is None and out["5"].fct_installment is None
    full = production.build_production(staging.load_staging(raw, RUN_TS), factor_scale=None)
    assert {r.listing_id: r.fct_installment for r in full.collect()}["2"] == 265


def test_imputation_matches_integer_formula(spark):
    prices = spark.range(0, 200001, 100).select(F.col("id").cast("decimal(18,0)").alias("p"))
    from lotwise.functions import impute_installment
    got = prices.select("p", impute_installment("p").alias("i"))
    exact = ((F.col("p").cast("long") * 5238 + 2476) / 4952).cast("long")
    expected = ((exact + 50) / 100).cast("long")
    assert got.filter(F.col("i").cast("long") != expected).count() == 0


def test_current_listing_takes_newest_observation(spark):
    raw = _raw(spark, [
        {"state": "A", "listing_id": "1", "price": "100", "extracted_date": dt.datetime(2025, 1, 2)},
        {"state": "A", "listing_id": "1", "price": "90", "extracted_date": dt.datetime(2025, 1, 5)},
        {"state": "A", "listing_id": "1", "price": "95", "extracted_date": None, "run_date": dt.date(2025, 1, 3)},
        {"state": None, "listing_id": "2", "price": "1"},
    ])
    out = production.current_listings(staging.staged_rows(raw), dt.datetime(2025, 1, 4)).collect()
    assert len(out) == 1 and out[0].fct_price == 90


def test_upsert_keeps_newer_rows(spark):
    cols = production.PROD_LISTINGS
    def row(lid, price, day):
        d = {f.name: None for f in cols.fields}
        d.update(listing_id=lid, fct_price=price, dim_extracted_date=dt.datetime(2025, 1, day))
        return tuple(d[f.name] for f in cols.fields)
    from decimal import Decimal as D
    existing = spark.createDataFrame([row("a", D(1), 5), row("b", D(2), 5), row("c", D(3), 5)], cols)
    incoming = spark.createDataFrame([row("b", D(20), 6), row("c", D(30), 4), row("d", D(40), 6)], cols)
    out = {r.listing_id: (r.fct_price, r.merge_action) for r in production.upsert_current(existing, incoming).collect()}
    assert out == {"a": (1, "unchanged"), "b": (20, "updated"), "c": (3, "kept_newer"), "d": (40, "inserted")}
    again = production.upsert_current(production.upsert_current(existing, incoming).drop("merge_action"), incoming)
    assert {r.listing_id: r.fct_price for r in again.collect()} == {k: v[0] for k, v in out.items()}


def test_duplicate_audit_numbers_hot_listing(spark, sf_mid):
    out = jobs.duplicate_audit(spark, sf_mid)
    hot = out.filter(F.col("listing_id") == "9000000").groupBy("car_model").agg(
        F.count(F.lit(1)).alias("n"), F.max("row_num_col").alias("mx"), F.countDistinct("row_num_col").alias("d"))
    for r in hot.collect():
        assert r.n == r.mx == r.d


def test_missing_batch_raises(spark, sf_small):
    with pytest.raises(FileNotFoundError):
        jobs.daily_sink(spark, sf_small, dt.date(1999, 1, 1)).count()


def test_upsert_tie_rules(spark):
    cols = production.PROD_LISTINGS
    from decimal import Decimal as D

    def row(price, title):
        d = {f.name: None for f in cols.fields}
        d.update(listing_id="a", fct_price=D(price), title=title, dim_extracted_date=dt.datetime(2025, 1, 5))
        return tuple(d[f.name] for f in cols.fields)
    old = spark.createDataFrame([row(2, "b")], cols)
    new = spark.createDataFrame([row(1, "z")], cols)
    assert production.upsert_current(old, new).first().title == "z"
    assert production.upsert_current(old, new, ties="smallest").first().title == "b"
    assert production.upsert_current(new, old, ties="smallest").first().title == "b"
