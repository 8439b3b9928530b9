"""Market history and listing analytics over landed observations.

Inputs are staged raw rows (``raw_listings`` with a state) or current
production rows. Per-listing work is done with partial aggregations (``min``
over a struct picks "the first by some order" map-side), so the featured ad
that recurs on every page never piles up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import canonical_model, model_from_url, parse_price
from lotwise.operators.ordered import ordered_scan
from lotwise.operators.production import micros


def seen_time(raw: DataFrame) -> Column:
    """Observation time: the scrape time, else midnight of the run date."""
    return F.coalesce(F.col("extracted_date"), F.col("run_date").cast("timestamp_ntz"))


def seen_day(raw: DataFrame) -> Column:
    """Observation day: the date of the scrape time, else the run date."""
    return F.coalesce(F.to_date("extracted_date"), F.col("run_date"))


def sightings(staged: DataFrame) -> DataFrame:
    """Staged rows with a listing id, their ``seen`` time, ``day`` and parsed ``price_value``."""
    rows = staged.filter(F.col("listing_id").isNotNull())
    return rows.withColumns({
        "seen": seen_time(rows),
        "day": seen_day(rows),
        "price_value": parse_price("price"),
    })


# Landing reports ----------------------------------------------------------

def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per landed file: rows scraped on a day before the file's run date, and how late."""
    late_by = F.datediff("run_date", F.to_date("extracted_date"))
    is_late = F.to_date("extracted_date") < F.col("run_date")
    return raw.groupBy("source_file").agg(
        F.min("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_late).alias("n_late"),
        F.coalesce(F.max(F.when(is_late, late_by)), F.lit(0)).cast("int").alias("max_days_late"),
        F.count_if(F.col("extracted_date").isNull()).alias("n_no_time"),
    )


def repeated_rows_report(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows (all columns, NULLs equal) and exact repeats."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    out = per_row.groupBy("source_file").agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return out.select("source_file", F.col("n_rows").cast("bigint"), "n_distinct",
                      (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeated"))


def url_model_mismatch(raw: DataFrame) -> DataFrame:
    """Raw rows whose stated model differs from the model named in the listing URL."""
    rows = raw.filter(F.col("url").isNotNull() & F.col("model").isNotNull()).withColumn(
        "url_model", model_from_url("url"))
    bad = rows.filter(F.col("url_model") != F.lower("model"))
    return bad.groupBy("url_model", "model").agg(F.count(F.lit(1)).alias("n"))


def title_year_mismatch(raw: DataFrame) -> DataFrame:
    """Per raw model: rows whose title starts with a year, and those where it differs from ``year``."""
    year_num = F.trim(F.col("year")).try_cast("decimal(38,18)")
    rows = raw.filter(F.col("title").rlike("^[0-9]{4} ") & year_num.isNotNull())
    title_year = F.substring("title", 1, 4).cast("int")
    year_value = F.when(F.abs(year_num) < F.lit(2 ** 31), year_num.cast("int"))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(~title_year.eqNullSafe(year_value)).alias("n_mismatch"),
    )


def state_variants(staged: DataFrame) -> DataFrame:
    """Spellings of each state (trimmed, lower-cased) with row counts and the main spelling."""
    norm = F.lower(F.regexp_replace("state", r"(?U)^\s+|\s+$", ""))
    per = staged.groupBy(norm.alias("norm"), "state").agg(F.count(F.lit(1)).alias("n"))
    # One row per spelling: the window covers the few spellings of one name.
    w = Window.partitionBy("norm")
    main = F.row_number().over(w.orderBy(F.col("n").desc(), F.col("state").asc())) == 1
    return per.select("norm", "state", "n", F.sum("n").over(w).cast("bigint").alias("n_norm"), main.alias("is_main"))


# Listing history ----------------------------------------------------------

def timed_lifecycle(sights: DataFrame) -> DataFrame:
    """``listing_lifecycle`` rows with ``first_priced`` and ``last_priced``.

    These hold the time (negative for the last) and price ``p`` of a listing's
    earliest and latest priced sighting; the smaller one comes first.
    """
    priced = F.col("price_value").isNotNull()
    first_p = F.min(F.when(priced, F.struct(micros("seen").alias("t"), F.col("price_value").alias("p"))))
    last_p = F.min(F.when(priced, F.struct((-micros("seen")).alias("t"), F.col("price_value").alias("p"))))
    per_day = sights.groupBy("listing_id", F.to_date("seen").alias("__d")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("seen").alias("__first"), F.max("seen").alias("__last"),
        first_p.alias("__fp"), last_p.alias("__lp"), F.min("price_value").alias("__minp"),
    )
    out = per_day.groupBy("listing_id").agg(
        F.to_date(F.min("__first")).alias("first_seen"),
        F.to_date(F.max("__last")).alias("last_seen"),
        F.sum("__n").cast("bigint").alias("n_sightings"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("__fp").alias("first_priced"), F.min("__lp").alias("last_priced"), F.min("__minp").alias("min_price"),
    )
    return out.select("listing_id", "first_seen", "last_seen", "n_sightings", "n_days",
                      F.col("first_priced.p").alias("first_price"), F.col("last_priced.p").alias("last_price"), "min_price",
                      "first_priced", "last_priced")


def listing_lifecycle(sights: DataFrame) -> DataFrame:
    """Per listing: first and last sighting, sightings, distinct days, first, last and lowest price."""
    return timed_lifecycle(sights).drop("first_priced", "last_priced")


def price_change_history(sights: DataFrame) -> DataFrame:
    """Every change of a listing's asking price, in order of sighting (then price descending).

    Repeats are collapsed first; the ordered comparison with the previous
    sighting runs skew-safe, so a listing seen on every page is split over
    tasks.
    """
    priced = sights.filter(F.col("price_value").isNotNull()).select(
        "listing_id", "seen", F.col("price_value").alias("new_price")).distinct()
    order = [F.col("seen").asc(), F.col("new_price").desc()]
    scanned = ordered_scan(priced, ["listing_id"], order, previous=[("new_price", "old_price")])
    changed = scanned.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return changed.select("listing_id", F.col("seen").alias("changed_at"), "old_price", "new_price",
                          (F.col("new_price") - F.col("old_price")).cast("decimal(18,0)").alias("change"))


def daily_new_listings(sights: DataFrame) -> DataFrame:
    """Listings seen for the first time per day and model."""
    first = sights.groupBy("listing_id").agg(
        F.min(F.struct("day", F.col("model").isNull().alias("__mn"), "model")).alias("__f"))
    rows = first.select(F.col("__f.day").alias("day"), canonical_model("__f.model").alias("car_model"))
    return rows.groupBy("day", "car_model").agg(F.count(F.lit(1)).alias("new_listings"))


def gone_listings(lifecycle: DataFrame, current: DataFrame, end_day: dt.date, days: int = 7) -> DataFrame:
    """Lifecycle rows of listings gone for more than ``days`` days, with ``days_listed, car_model, state``."""
    gone = lifecycle.filter(F.datediff(F.lit(end_day), "last_seen") > days).withColumn(
        "days_listed", F.datediff("last_seen", "first_seen") + 1)
    return gone.join(current.select("listing_id", canonical_model("dim_car_model").alias("car_model"),
                                    F.col("dim_state").alias("state")), "listing_id")


def days_on_market(lifecycle: DataFrame, current: DataFrame, end_day: dt.date, days: int = 7) -> DataFrame:
    """Per model and state: listings gone for more than ``days`` days, mean and longest time listed."""
    return gone_listings(lifecycle, current, end_day, days).groupBy("car_model", "state").agg(
        F.count(F.lit(1)).alias("n_gone"), F.avg("days_listed").alias("mean_days"), F.max("days_listed").cast("int").alias("max_days"))


def monthly_price_index(sights: DataFrame) -> DataFrame:
    """Per model and calendar month: listings and the mean of each listing's last price that month."""
    priced = sights.filter(F.col("price_value").isNotNull()).withColumns({
        "car_model": canonical_model("model"),
        "month": F.trunc("seen", "month"),
    })
    last = priced.groupBy("car_model", "month", "listing_id").agg(
        F.min(F.struct((-micros("seen")).alias("t"), F.col("price_value").alias("p"))).alias("__l"))
    return last.groupBy("car_model", "month").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(F.col("__l.p").cast("double")).alias("mean_price"))


def weekly_state_counts(sights: DataFrame) -> DataFrame:
    """Distinct listings and rows per state and week (weeks start on Monday)."""
    rows = sights.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("day").cast("timestamp_ntz"))))
    per = rows.groupBy("week_start", "state", "listing_id").agg(F.count(F.lit(1)).alias("__n"))
    return per.groupBy("week_start", "state").agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum("__n").cast("bigint").alias("n_rows"))


def newest_sellers(staged: DataFrame) -> DataFrame:
    """``listing_id, seller, state`` of each listing's newest observation."""
    rows = staged.filter(F.col("listing_id").isNotNull())
    rank = F.struct(
        F.col("extracted_date").isNull().alias("__en"), (-micros("extracted_date")).alias("__t"),
        (-F.datediff("run_date", F.lit(dt.date(1970, 1, 1)))).alias("__r"), "seller", "state",
    )
    return rows.groupBy("listing_id").agg(F.min(rank).alias("__b")).select("listing_id", "__b.seller", "__b.state")


def seller_mix_by_state(staged: DataFrame) -> DataFrame:
    """Dealer, private and other sellers per state, from each listing's newest observation."""
    out = newest_sellers(staged).groupBy("state").agg(
        F.count_if(F.col("seller") == "AutoDealer").alias("n_dealer"),
        F.count_if(F.col("seller") == "Person").alias("n_private"),
        F.count_if(F.col("seller").isNull() | ~F.col("seller").isin("AutoDealer", "Person")).alias("n_other"),
    )
    total = F.col("n_dealer") + F.col("n_private") + F.col("n_other")
    return out.withColumn("dealer_share", F.col("n_dealer") / total)


def installment_imputation_share(production_with_raw: DataFrame) -> DataFrame:
    """Per model: production rows with an advertised, an imputed or no installment.

    The input carries ``raw_installment``, the staged text each row was kept from.
    """
    given = F.col("raw_installment").isNotNull() & F.col("fct_installment").isNotNull()
    imputed = F.col("raw_installment").isNull() & F.col("fct_installment").isNotNull()
    out = production_with_raw.groupBy("dim_car_model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(given).alias("n_given"), F.count_if(imputed).alias("n_imputed"),
        F.count_if(F.col("fct_installment").isNull()).alias("n_missing"),
    )
    return out.withColumn("share_imputed", F.col("n_imputed") / F.col("n_rows"))


# Current-listing analytics --------------------------------------------------

def model_year_price_curve(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("fct_year").isNotNull() & F.col("fct_price").isNotNull())
    return rows.groupBy("dim_car_model", "fct_year").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(F.col("fct_price").cast("double")).alias("mean_price"),
        F.min("fct_price").alias("min_price"), F.max("fct_price").alias("max_price"))


def variant_price_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("dim_car_model", "dim_variant").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count("fct_price").alias("n_priced"),
        F.avg(F.col("fct_price").cast("double")).alias("mean_price"),
        F.avg(F.col("fct_mileage").cast("double")).alias("mean_mileage"))


def mileage_band_prices(current: DataFrame, width: int = 20000) -> DataFrame:
    rows = current.filter(F.col("fct_mileage").isNotNull() & (F.col("fct_mileage") >= 0) & F.col("fct_price").isNotNull())
    band = (F.floor(F.col("fct_mileage") / F.lit(width)) * F.lit(width)).cast("bigint")
    return rows.groupBy("dim_car_model", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(F.col("fct_price").cast("double")).alias("mean_price"))


def state_model_share(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("dim_state").isNotNull() & F.col("dim_car_model").isNotNull())
    per = rows.groupBy("dim_state", "dim_car_model").agg(F.count(F.lit(1)).alias("n"))
    # Windows over aggregated (state, model) cells only.
    by_state = Window.partitionBy("dim_state")
    by_model = Window.partitionBy("dim_car_model")
    return per.select("dim_state", "dim_car_model", "n", (F.col("n") / F.sum("n").over(by_state)).alias("share_of_state"),
                      (F.col("n") / F.sum("n").over(by_model)).alias("share_of_model"))


def price_outliers(current: DataFrame, min_group: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Listings priced more than ``z_limit`` standard deviations from their (model, year) mean."""
    rows = current.filter(F.col("fct_price").isNotNull() & F.col("fct_year").isNotNull())
    stats = rows.groupBy("dim_car_model", "fct_year").agg(
        F.count(F.lit(1)).alias("__n"), F.avg(F.col("fct_price").cast("double")).alias("group_mean"),
        F.stddev_samp(F.col("fct_price").cast("double")).alias("__sd"),
    ).filter((F.col("__n") >= min_group) & (F.col("__sd") > 0))
    joined = rows.join(stats, ["dim_car_model", "fct_year"])
    z = (F.col("fct_price").cast("double") - F.col("group_mean")) / F.col("__sd")
    out = joined.withColumn("z", z).filter(F.abs(F.col("fct_price").cast("double") - F.col("group_mean"))
                                           > F.lit(z_limit) * F.col("__sd"))
    return out.select("listing_id", "dim_car_model", "fct_year", "fct_price", "group_mean", "z")


def price_drop_leaderboard(lifecycle: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` listings by fall from first to lowest price."""
    rows = lifecycle.filter(F.col("first_price").isNotNull() & F.col("min_price").isNotNull()
                            & (F.col("min_price") < F.col("first_price")))
    rows = rows.select("listing_id", "first_price", "min_price",
                       (F.col("first_price") - F.col("min_price")).cast("decimal(18,0)").alias("drop"))
    rows = rows.withColumn("drop_share", F.col("drop").cast("double") / F.col("first_price").cast("double"))
    order = [F.col("drop").desc(), F.col("listing_id").asc()]
    top = rows.orderBy(*order).limit(k)
    # At most k rows: numbering the limited result in one task is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_pos"), *rows.columns)


def median_price(current: DataFrame) -> DataFrame:
    """Exact median price per model, year and state.

    Spark's exact percentile keeps one counter per distinct price in its
    partial buffers, so a hot state costs memory per distinct price, not per row.
    """
    rows = current.filter(F.col("fct_price").isNotNull() & F.col("fct_year").isNotNull() & F.col("dim_state").isNotNull())
    return rows.groupBy("dim_car_model", "fct_year", "dim_state").agg(
        F.count(F.lit(1)).alias("n_listings"), F.median(F.col("fct_price").cast("double")).alias("median_price"))


def approx_price_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per model and year from mergeable quantile sketches."""
    rows = current.filter(F.col("fct_price").isNotNull() & F.col("fct_year").isNotNull())
    q = F.percentile_approx("fct_price", [0.5, 0.9], accuracy)
    out = rows.groupBy("dim_car_model", "fct_year").agg(F.count(F.lit(1)).alias("n_listings"), q.alias("__q"))
    return out.select("dim_car_model", "fct_year", "n_listings", F.col("__q")[0].cast("decimal(18,0)").alias("p50"),
                      F.col("__q")[1].cast("decimal(18,0)").alias("p90"))


def approx_distinct_listings(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listings per run date and state, exact row counts.

    Mergeable HLL sketches (Apache DataSketches, ``2 ** lg_config_k``
    buckets): small groups are counted exactly in the sketch's list mode,
    large ones within about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at 14)
    relative standard error, with at most a few kilobytes per group.
    """
    rows = staged.filter(F.col("listing_id").isNotNull())
    # Sketches ignore empty text, so no id is handed over empty.
    out = rows.groupBy("run_date", "state").agg(
        F.hll_sketch_agg(F.concat(F.lit("id "), "listing_id"), lg_config_k).alias("__sketch"), F.count(F.lit(1)).alias("n_rows"))
    return out.select("run_date", "state", F.hll_sketch_estimate("__sketch").cast("double").alias("n_approx"), "n_rows")


def stratified_review_sample(staged: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each staged row kept independently with probability ``fraction``.

    ``staged`` is read from Parquet. A row is drawn by its file and its place
    there, so a seed gives the same sample however the files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return staged.filter(F.shiftrightunsigned(place, 11) < int(fraction * 2**53)).select(
        "listing_id", "model", "price", "state", "url", "run_date")
