"""Listings most like each other, found among neighbours in order of mileage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.ordered import ordered_scan

GROUP = ["dim_car_model", "dim_variant", "fct_year"]


def comparable_listings(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` listings of the same model, variant and year with the closest mileage, for each current listing.

    Equal gaps rank by the smaller id. Listings with one mileage have the same
    nearest ones apart from themselves, so the search runs once per mileage: its
    first ``k + 1`` ids, the ``k`` before it and the ``k`` after it are enough. A
    large group is scanned in order by many tasks; no listing meets all others.
    """
    columns = [*GROUP, "fct_mileage", "listing_id", "fct_price"]
    rows = current.select(columns).dropna()
    same = Window.partitionBy(*GROUP, "fct_mileage").orderBy("listing_id")
    # Ranks above the limit are dropped before the shuffle.
    heads = rows.withColumn("__n", F.row_number().over(same)).filter(F.col("__n") <= k + 1).drop("__n").withColumn(
        "__offer", F.struct("fct_mileage", "listing_id", "fct_price"))
    # Among equal mileages the smallest id comes last, so it is the nearest for the next mileage.
    last = F.col("listing_id").desc()
    below = ordered_scan(heads, GROUP, [F.col("fct_mileage").asc(), last], recent=[("__offer", "__below", k)])
    both = ordered_scan(below, GROUP, [F.col("fct_mileage").desc(), last], recent=[("__offer", "__above", k)])
    # The largest id of a mileage comes first in both scans, with no equal mileage before it.
    around = both.groupBy(*GROUP, "fct_mileage").agg(
        F.concat(F.max_by("__below", "listing_id"), F.collect_list("__offer"), F.max_by("__above", "listing_id")).alias("__near"))
    ranked = F.slice(F.array_sort(F.transform("__near", lambda o: F.struct(
        F.abs(o["fct_mileage"] - F.col("fct_mileage")).cast("decimal(18,0)").alias("gap"), o["listing_id"].alias("id"),
        o["fct_price"].alias("price")))), 1, k + 1)
    nearest = around.select(*GROUP, "fct_mileage", ranked.alias("__near"))
    others = F.slice(F.filter("__near", lambda o: o["id"] != F.col("listing_id")), 1, k)
    pairs = rows.join(nearest, [*GROUP, "fct_mileage"]).select("listing_id", "fct_price", F.posexplode(others).alias("__pos", "__o"))
    return pairs.select("listing_id", (F.col("__pos") + 1).alias("rank"), F.col("__o.id").alias("other_id"),
                        F.col("__o.gap").alias("mileage_gap"),
                        (F.col("fct_price") - F.col("__o.price")).cast("decimal(18,0)").alias("price_gap"))
