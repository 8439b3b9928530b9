"""The skew-safe ordered scan equals plain windows, hot keys and NULL keys included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lotwise.operators.ordered import global_positions, ordered_scan


def _data(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 30)}"),
             rnd.randint(0, 40), i) for i in range(4000)]
    return spark.createDataFrame(rows, "k string, v int, id int")


def test_grouped_scan_matches_window(spark):
    df = _data(spark)
    out = ordered_scan(df, ["k"], [F.col("v").asc(), F.col("id").asc()], sums=[(F.lit(1), "rn"), ("v", "cum")],
                       previous=[("id", "prev_id")], partitions=7)
    w = Window.partitionBy("k").orderBy("v", "id")
    ref = df.select("k", "v", "id", F.row_number().over(w).cast("long").alias("rn"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                    F.lag("id").over(w).alias("prev_id"))
    got = out.select(*ref.columns)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_global_positions_match_window(spark):
    df = _data(spark)
    got = global_positions(df, [F.col("v").desc(), F.col("id").asc()], partitions=5)
    ref = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert got.exceptAll(ref).count() == 0 and got.count() == 4000


def test_empty_null_and_single_key_inputs(spark):
    empty = spark.createDataFrame([], "k string, v int, id int")
    assert ordered_scan(empty, ["k"], [F.col("v").asc()], sums=[(F.lit(1), "rn")]).count() == 0
    assert global_positions(empty, [F.col("v").asc()]).count() == 0
    nulls = spark.createDataFrame([(None, i, i) for i in range(50)], "k string, v int, id int")
    out = ordered_scan(nulls, ["k"], [F.col("v").asc()], sums=[(F.lit(1), "rn")], previous=[("v", "prev")], partitions=6)
    rows = sorted((r.v, r.rn, r.prev) for r in out.collect())
    assert rows == [(i, i + 1, i - 1 if i else None) for i in range(50)]
    hot = spark.createDataFrame([("x", i % 7, i) for i in range(300)], "k string, v int, id int")
    got = ordered_scan(hot, ["k"], [F.col("v").asc(), F.col("id").asc()], sums=[(F.lit(1), "rn")], partitions=9)
    assert sorted(r.rn for r in got.collect()) == list(range(1, 301))
