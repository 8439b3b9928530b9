"""Listings over time: attribute versions, re-posted vehicles, stock per week, price drops."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import canonical_model
from lotwise.functions.parsing import blank_to_null
from lotwise.operators.ordered import ordered_scan
from lotwise.operators.production import typed_measures

#: Attributes whose changes open a new version of a listing.
TRACKED = ("dim_car_model", "fct_price", "dim_variant", "transmission", "fct_year", "fct_mileage", "dim_color",
           "dim_location", "dim_state")


def listing_versions(sights: DataFrame) -> DataFrame:
    """Every version of each listing's attributes with the time it was valid.

    ``sights`` are sightings (``market.sightings``). Of several at one time the
    newest run date counts, then the smallest values. A missing or empty value
    was not read, so the last known one stays; a version ends when a read value
    differs. The scan is ordered within a listing but spread over tasks, so a
    listing on every page is no burden.
    """
    measures = typed_measures()
    read = {
        "dim_car_model": blank_to_null(canonical_model("model")), "fct_price": measures["fct_price"],
        "dim_variant": blank_to_null("variant"), "transmission": blank_to_null("transmission"),
        "fct_year": measures["fct_year"], "fct_mileage": measures["fct_mileage"], "dim_color": blank_to_null("color"),
        "dim_location": blank_to_null("location"), "dim_state": blank_to_null("state"),
    }
    newest = (-F.datediff("run_date", F.lit(dt.date(1970, 1, 1)))).alias("__newest")
    times = sights.groupBy("listing_id", "seen").agg(
        F.min(F.struct(newest, *[read[c].alias(c) for c in TRACKED])).alias("__v"))
    rows = times.select("listing_id", "seen", *[F.col(f"__v.{c}").alias(c) for c in TRACKED])
    scanned = ordered_scan(rows, ["listing_id"], [F.col("seen").asc()], previous=[("seen", "__before")],
                           carried=[(c, f"__known_{c}") for c in TRACKED])
    changed = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"__known_{c}")) for c in TRACKED]
    opening = scanned.filter(F.col("__before").isNull() | reduce(Column.__or__, changed))
    versions = opening.select("listing_id", F.col("seen").alias("valid_from"),
                              *[F.coalesce(c, f"__known_{c}").alias(c) for c in TRACKED])
    closed = ordered_scan(versions, ["listing_id"], [F.col("valid_from").desc()], previous=[("valid_from", "valid_to")])
    return closed.select("listing_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def vehicle_histories(lifecycle: DataFrame, groups: DataFrame) -> DataFrame:
    """Each vehicle over all its postings: true time on the market and true price change.

    ``lifecycle`` has the rows of ``market.timed_lifecycle``; ``groups`` tells
    which listings are one vehicle (``listing_id, group_id``), and a listing
    without a group is a vehicle of its own.
    """
    rows = lifecycle.join(groups.select("listing_id", "group_id"), "listing_id", "left")
    out = rows.groupBy(F.coalesce("group_id", "listing_id").alias("vehicle_id")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max(F.struct("first_seen", "listing_id")).alias("latest"),
        F.min("first_priced").alias("first_priced"), F.min("last_priced").alias("last_priced"))
    days_since = lambda start: (F.datediff("last_seen", start) + 1).cast("int")
    return out.select("vehicle_id", "n_listings", "first_seen", "last_seen", days_since("first_seen").alias("days_total"),
                      F.col("latest.listing_id").alias("latest_id"), days_since("latest.first_seen").alias("days_shown"),
                      F.col("first_priced.p").alias("first_price"), F.col("last_priced.p").alias("last_price"))


def inventory_turnover(lifecycle: DataFrame, sellers: DataFrame, end_day: dt.date, days: int = 7) -> DataFrame:
    """Per week, seller type and state: listings in stock, added and gone, and the share gone.

    A listing is in stock from the week it was first seen to the week it was last
    seen, and gone if it wasn't seen in the last ``days`` days before
    ``end_day``. ``sellers`` gives its ``seller`` and ``state``. Listings become
    a start and an end; running sums over these, at most one row per week and
    group, give the stock.
    """
    week = lambda day: F.to_date(F.date_trunc("week", F.col(day).cast("timestamp_ntz")))
    event = lambda at, added, left, gone: F.struct(at.alias("week"), F.lit(added).alias("added"), F.lit(left).alias("left"), gone.alias("gone"))
    gone = (F.datediff(F.lit(end_day), "last_seen") > days).cast("int")
    events = lifecycle.join(sellers, "listing_id").select("seller", "state", F.inline(F.array(
        event(week("first_seen"), 1, 0, F.lit(0)), event(week("last_seen"), 0, 0, gone),
        event(F.date_add(week("last_seen"), 7), 0, 1, F.lit(0)))))
    weekly = events.groupBy("seller", "state", "week").agg(*[F.sum(c).alias(c) for c in ("added", "left", "gone")])
    w = Window.partitionBy("seller", "state").orderBy("week")
    stocked = weekly.withColumns({"n_stock": F.sum(F.col("added") - F.col("left")).over(w), "next": F.lead("week").over(w)})
    # The stock stays as it is until the next event.
    weeks = stocked.filter("n_stock > 0").select("*", F.explode(
        F.sequence("week", F.date_sub("next", 7), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    in_week = lambda c: F.when(F.col("week_start") == F.col("week"), F.col(c)).otherwise(0).cast("bigint")
    out = weeks.select("week_start", "seller", "state", "n_stock", in_week("added").alias("n_added"), in_week("gone").alias("n_gone"))
    return out.withColumn("turnover", F.col("n_gone") / F.col("n_stock"))


def price_elasticity(gone: DataFrame) -> DataFrame:
    """Per model and state, how price drops of gone listings (``market.gone_listings``) relate to their days listed.

    ``elasticity`` is the slope of the least-squares line of ln(days) against
    ln(last price / first price), from sums that add up across tasks; NULL when
    all ratios are equal.
    """
    rows = gone.filter("first_price > 0 AND last_price > 0").withColumn(
        "ratio", F.col("last_price").cast("double") / F.col("first_price").cast("double"))
    dropped = F.col("ratio") < 1
    slope = F.regr_slope(F.log("days_listed"), F.log("ratio"))
    return rows.groupBy("car_model", "state").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_if(dropped).alias("n_dropped"),
        F.avg(F.when(dropped, 1 - F.col("ratio"))).alias("mean_drop"),
        F.avg(F.when(dropped, F.col("days_listed"))).alias("mean_days_dropped"),
        F.avg(F.when(~dropped, F.col("days_listed"))).alias("mean_days_other"),
        F.when(F.min("ratio") < F.max("ratio"), slope).alias("elasticity"))
