"""Estimates, samples and the learned price model, checked against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lotwise.operators import market, pricing, staging
from lotwise.plans import jobs


def test_approx_distinct_within_five_percent(spark, sf_mid):
    got = jobs.approx_distinct_listings(spark, sf_mid)
    staged = staging.staged_rows(jobs.raw(spark, sf_mid)).filter(F.col("listing_id").isNotNull())
    exact = staged.groupBy("run_date", "state").agg(F.countDistinct("listing_id").alias("exact"),
                                                    F.count(F.lit(1)).alias("rows"))
    joined = got.join(exact, ["run_date", "state"], "full")
    assert joined.filter(F.col("n_approx").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("n_approx") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert joined.filter(F.col("n_rows") != F.col("rows")).count() == 0


def test_approx_quantiles_rank_error(spark, sf_mid):
    got = jobs.approx_price_quantiles(spark, sf_mid)
    cur = jobs.current_listings(spark, sf_mid).filter(F.col("fct_price").isNotNull() & F.col("fct_year").isNotNull())
    keys = ["dim_car_model", "fct_year"]
    ranked = cur.select(*keys, "fct_price")
    joined = ranked.join(got, [ranked[k].eqNullSafe(got[k]) for k in keys]).select(
        ranked["dim_car_model"], ranked["fct_year"], "fct_price", "p50", "p90", "n_listings")
    stats = joined.groupBy("dim_car_model", "fct_year", "p50", "p90", "n_listings").agg(
        F.count_if(F.col("fct_price") < F.col("p50")).alias("lt50"), F.count_if(F.col("fct_price") <= F.col("p50")).alias("le50"),
        F.count_if(F.col("fct_price") < F.col("p90")).alias("lt90"), F.count_if(F.col("fct_price") <= F.col("p90")).alias("le90"),
        F.count(F.lit(1)).alias("n"))
    for r in stats.collect():
        assert r.n == r.n_listings
        for q, lt, le in ((0.5, r.lt50, r.le50), (0.9, r.lt90, r.le90)):
            # The value occurs in the group (its ranks are lt+1..le) and one of
            # those ranks lies within 0.01 * n of the exact rank.
            target = math.ceil(q * r.n)
            assert le > lt
            assert lt + 1 <= target + 0.01 * r.n and le >= target - 0.01 * r.n


def test_stratified_sample_bounds_and_repeatable(spark, sf_mid):
    fraction = 0.05
    a = jobs.stratified_review_sample(spark, sf_mid, fraction=fraction, seed=7)
    b = jobs.stratified_review_sample(spark, sf_mid, fraction=fraction, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() > 0
    staged = staging.staged_rows(jobs.raw(spark, sf_mid)).select("listing_id", "model", "price", "state", "url", "run_date")
    assert a.exceptAll(staged).count() == 0
    sizes = {r.state: r["count"] for r in a.groupBy("state").count().collect()}
    for r in staged.groupBy("state").count().collect():
        n = r["count"]
        bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert abs(sizes.get(r.state, 0) - fraction * n) <= bound


def test_fair_price_holdout_accuracy_and_deals(spark, sf_mid):
    fair = jobs.fair_price_model(spark, sf_mid)
    ape = F.abs(F.col("predicted_price") - F.col("fct_price")) / F.col("fct_price")
    hold = fair.filter("in_holdout").agg(F.median(ape).alias("m"), F.min("predicted_price").alias("lo")).first()
    assert hold.m <= 0.15
    assert fair.filter(F.col("predicted_price") <= 0).count() == 0
    assert fair.filter(~F.col("in_holdout") & F.col("listing_id").endswith("0")).count() == 0
    deals = jobs.underpriced_listings(spark, sf_mid)
    assert deals.filter(F.col("fct_price") > 0.8 * F.col("predicted_price") + 1e-6).count() == 0
    assert deals.filter(F.abs(F.col("discount") - (1 - F.col("fct_price") / F.col("predicted_price"))) > 1e-9).count() == 0


def test_median_handles_even_counts(spark):
    rows = spark.createDataFrame([("M", 2020, "A", p) for p in (1, 2, 3, 10)] + [("M", 2020, "B", 5)],
                                 "dim_car_model string, fct_year int, dim_state string, fct_price int")
    rows = rows.withColumn("fct_price", F.col("fct_price").cast("decimal(18,0)"))
    out = {r.dim_state: r.median_price for r in market.median_price(rows).collect()}
    assert out == {"A": 2.5, "B": 5.0}


def test_state_model_share_sums_to_one(spark, sf_mid):
    out = jobs.state_model_share(spark, sf_mid)
    for col, key in (("share_of_state", "dim_state"), ("share_of_model", "dim_car_model")):
        sums = out.groupBy(key).agg(F.sum(col).alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_sample_does_not_depend_on_file_splits(spark, sf_mid):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for size in ("128m", "50k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, jobs.stratified_review_sample(spark, sf_mid, fraction=0.1, seed=7).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] != []


def test_price_model_takes_thousands_of_variants(spark):
    """Listings made up for the test: 6,000 variants, priced by age alone."""
    rows = spark.range(12_000).select(
        F.col("id").cast("string").alias("listing_id"), F.lit("Myvi").alias("dim_car_model"),
        F.concat(F.lit("v"), F.col("id") % 6000).alias("dim_variant"), F.lit("Auto").alias("transmission"),
        F.lit("Johor").alias("dim_state"), (2010 + F.col("id") % 13).cast("int").alias("fct_year"),
        F.lit(50_000).alias("fct_mileage"), (20_000 * F.pow(F.lit(1.08), F.col("id") % 13)).cast("int").alias("fct_price"))
    fair = pricing.fair_price_model(rows)
    error = fair.filter("in_holdout").agg(F.median(F.abs(F.col("predicted_price") / F.col("fct_price") - 1))).first()[0]
    assert fair.count() == 12_000 and error <= 0.15
