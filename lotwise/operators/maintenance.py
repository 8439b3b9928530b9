"""Table maintenance: the recent-listings registry, the image table, stale rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import parse_price
from lotwise.operators.production import micros
from lotwise.session import ensure_checkpoint_dir

RETENTION_DAYS = 7


def registry_status(registry: DataFrame, run_date: dt.date | None = None, days: int = RETENTION_DAYS) -> DataFrame:
    """Each registry entry's age on ``run_date`` and whether it still suppresses sightings.

    Without a run date, the newest entry date is used (one aggregated row).
    """
    when = F.lit(run_date) if run_date is not None else F.col("__run_date")
    rows = registry
    if run_date is None:
        newest = registry.agg(F.max("extracted_date").alias("__run_date")).withColumn("__one", F.lit(1))
        # One aggregated row on the right.
        rows = registry.withColumn("__one", F.lit(1)).join(F.broadcast(newest), "__one")
    age = F.datediff(when, F.col("extracted_date"))
    return rows.select("listing_id", "extracted_date", age.alias("age_days"),
                       F.coalesce(age <= days, F.lit(False)).alias("live"))


def refresh_registry(previous: DataFrame, sightings: DataFrame, run_date: dt.date,
                     days: int = RETENTION_DAYS) -> DataFrame:
    """The registry as of ``run_date`` from the previous version and the day's sightings.

    ``sightings`` are daily-sink rows (``listing_id, car_model, price,
    extracted_date``). Per listing the newest candidate date wins; on equal
    dates a sighting beats a registry row, then the latest scrape time, the
    larger price and the smaller model. Entries older than ``days`` expire.
    """
    far = F.lit(1 << 40)
    seen = sightings.filter(F.col("listing_id").isNotNull()).select(
        "listing_id", "car_model", parse_price("price").alias("price"),
        F.to_date("extracted_date").alias("extracted_date"), F.lit(0).alias("__src"),
        F.coalesce(-micros("extracted_date"), far).alias("__t"),
    )
    old = previous.select(
        "listing_id", "car_model", F.col("price").cast("decimal(18,0)"), "extracted_date",
        F.lit(1).alias("__src"), far.alias("__t"),
    )
    cand = seen.unionByName(old).withColumn(
        "__d", F.coalesce(-F.datediff(F.col("extracted_date"), F.lit(dt.date(1970, 1, 1))), far))
    rank = F.struct(
        "__d", "__src", "__t", F.col("price").isNull().alias("__pn"), (-F.col("price")).alias("__np"),
        "car_model", "price", "extracted_date",
    )
    best = cand.groupBy("listing_id").agg(F.min(rank).alias("__b"))
    out = best.select("listing_id", "__b.car_model", "__b.price", "__b.extracted_date")
    return out.filter(F.datediff(F.lit(run_date), F.col("extracted_date")) <= days)


def recent_dedup_backfill(sightings: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Listing-days the recent-listings rule admits over a whole history.

    ``sightings`` holds ``listing_id`` and ``day``. A day is admitted when
    the listing has no sighting in the ``days`` days before it; every
    sighting refreshes the window. Rows are first reduced to one per
    (listing, day), so the window sees at most one row per calendar day of a
    listing however hot it is.
    """
    return admitted_days(sightings.groupBy("listing_id", "day").agg(F.count(F.lit(1)).alias("n_rows")), days)


def admitted_days(per_day: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """The rows (one per ``listing_id`` and ``day``) without another of their listing in the ``days`` days before."""
    prev = F.lag("day").over(Window.partitionBy("listing_id").orderBy("day"))
    flagged = per_day.withColumn("__prev", prev)
    admitted = flagged.filter(F.col("__prev").isNull() | (F.datediff("day", "__prev") > days))
    return admitted.select("listing_id", "day", "n_rows")


def listing_images(staged: DataFrame, max_url_length: int = 255) -> DataFrame:
    """Unique (listing_id, image_url) rows from staged image arrays; flags over-long URLs."""
    pairs = staged.filter(F.col("listing_id").isNotNull()).select(
        "listing_id", F.explode("image").alias("image_url")
    ).filter(F.col("image_url").isNotNull()).distinct()
    return pairs.withColumn("too_long", F.length("image_url") > max_url_length)


def merge_images(previous: DataFrame, day: DataFrame) -> DataFrame:
    """The image table (``listing_id, image_url``) after a day: its rows and the day's, each pair once."""
    pairs = ["listing_id", "image_url"]
    return previous.select(*pairs).unionByName(day.select(*pairs)).distinct()


def refresh_images(previous: DataFrame, day_rows: DataFrame, prod: DataFrame) -> DataFrame:
    """The image table after merging one day's staged rows, without listings that production lacks.

    Production then holds the listings of ``prod`` and those of the day. Only
    the day's rows are read, not the history that ``previous`` was built from.
    """
    held = prod.select("listing_id").unionByName(day_rows.select("listing_id")).distinct()
    return merge_images(previous, listing_images(day_rows)).join(held, "listing_id", "left_semi")


def compare_images(previous: DataFrame, current: DataFrame, max_url_length: int = 255) -> DataFrame:
    """Every pair of either version with ``too_long``, ``is_new`` (only in ``current``) and ``is_gone`` (only in ``previous``)."""
    sides = previous.select("listing_id", "image_url", F.lit(False).alias("now")).unionByName(
        current.select("listing_id", "image_url", F.lit(True).alias("now")))
    return sides.groupBy("listing_id", "image_url").agg(F.min("now").alias("is_new"), (~F.max("now")).alias("is_gone")).select(
        "listing_id", "image_url", (F.length("image_url") > max_url_length).alias("too_long"), "is_new", "is_gone")


def orphan_images(images: DataFrame, prod: DataFrame) -> DataFrame:
    """Image rows with ``has_listing``: whether the production table holds their listing."""
    keys = prod.select("listing_id").distinct().withColumn("has_listing", F.lit(True))
    joined = images.join(keys, "listing_id", "left")
    return joined.select("listing_id", "image_url", F.coalesce("has_listing", F.lit(False)).alias("has_listing"))


def image_count_stats(staged: DataFrame, images: DataFrame) -> DataFrame:
    """How many staged listings have each number of distinct images, zero included."""
    listings = staged.filter(F.col("listing_id").isNotNull()).select("listing_id").distinct()
    per = images.groupBy("listing_id").agg(F.count(F.lit(1)).alias("__n"))
    n = listings.join(per, "listing_id", "left").select(F.coalesce("__n", F.lit(0)).cast("bigint").alias("n_images"))
    return n.groupBy("n_images").agg(F.count(F.lit(1)).alias("n_listings"))


def relisted_groups(images: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """Connected components of listings linked by shared image URLs.

    Min-label propagation over the listing-image graph with pointer jumping:
    each round a listing takes the smallest label among the listings that
    share an image with it, then the label of that label. Labels are
    checkpointed every round so the lineage stays short; the loop ends when
    no label changes. Only listings with at least one link are returned.
    """
    spark = images.sparkSession
    ensure_checkpoint_dir(spark)
    # Only URLs shared by two or more listings can link anything.
    pairs = images.select("listing_id", "image_url").distinct()
    shared = pairs.groupBy("image_url").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    edges = pairs.join(shared.select("image_url"), "image_url", "left_semi").checkpoint()
    labels = edges.select("listing_id").distinct().withColumn("label", F.col("listing_id")).checkpoint()
    for _ in range(max_rounds):
        per_image = edges.join(labels, "listing_id").groupBy("image_url").agg(F.min("label").alias("__m"))
        proposed = edges.join(per_image, "image_url").groupBy("listing_id").agg(F.min("__m").alias("__m"))
        stepped = labels.join(proposed, "listing_id", "left").select(
            "listing_id", F.col("label").alias("__old"), F.least("label", F.coalesce("__m", "label")).alias("label"))
        jump = stepped.select(F.col("listing_id").alias("__l"), F.col("label").alias("__ll"))
        jumped = stepped.join(jump, stepped["label"] == jump["__l"], "left").select(
            "listing_id", "__old", F.least("label", F.coalesce("__ll", "label")).alias("label")).checkpoint()
        # Labels only decrease, so the rounds stop once no label moved.
        changed = jumped.filter(F.col("label") != F.col("__old")).limit(1).count()
        labels = jumped.drop("__old")
        if changed == 0:
            break
    else:
        raise RuntimeError("image groups did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label")
    return out.select("listing_id", F.col("label").alias("group_id"), "group_size")


def stale_listings(prod: DataFrame, sightings: DataFrame, end_day: dt.date,
                   days: int = RETENTION_DAYS) -> DataFrame:
    """Production listings not sighted for more than ``days`` days before ``end_day``.

    ``sightings`` holds ``listing_id`` and ``day``. ``days_unseen`` counts
    from the last sighting, else from the row's own extraction date.
    """
    last = sightings.groupBy("listing_id").agg(F.max("day").alias("last_seen"))
    joined = prod.select("listing_id", "dim_extracted_date").join(last, "listing_id", "left")
    end = F.lit(end_day)
    unseen = F.datediff(end, F.coalesce("last_seen", F.to_date("dim_extracted_date")))
    stale = joined.filter(F.col("last_seen").isNull() | (F.datediff(end, "last_seen") > days))
    return stale.select("listing_id", "last_seen", unseen.alias("days_unseen"))


def split_orphans(images: DataFrame, prod: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(surviving image rows, orphan rows whose listing left production)."""
    flagged = orphan_images(images, prod)
    return (flagged.filter("has_listing").select("listing_id", "image_url"),
            flagged.filter(~F.col("has_listing")).select("listing_id", "image_url"))
