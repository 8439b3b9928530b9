"""Mixing sources of text to target weights, with DataFrame functions only.

Every document gets a random key from a hash. Within a source the documents
follow each other by key, and those before the source's budget is used up are
taken. Sums up to a document come in two steps: over ranges of keys, then within
a range. Keys are spread evenly, so the ranges are too, also in a source that
holds most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import stored
from lotwise.operators.ordered import global_positions, ordered_scan

#: Words, as runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[int], percent: int, epochs: int) -> DataFrame:
    """``source, source_size`` with the ``target`` of each source.

    The sources, in order of their names with null last, take turns at
    ``weights`` and share ``percent`` of all words by them. A source gives at
    most ``epochs`` times its own words; the others share what it can't give.
    """
    turns = F.array(*[F.lit(w) for w in weights])
    placed = global_positions(sources, [F.col("source").asc_nulls_last()], "place")
    weighted = stored(placed.select("source", "source_size", F.get(turns, F.pmod(F.col("place") - 1, F.lit(len(weights)))).alias("weight"),
                                    (epochs * F.col("source_size")).alias("most")), "source-weights")
    total = weighted.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    words = (total["size"] or 0) * percent / 100
    # Sources that give all they have come first, as they have least for their weight.
    scarce = ordered_scan(weighted.withColumn("per_weight", F.col("most") / F.col("weight")), [], [F.col("per_weight"), F.col("source").asc_nulls_last()],
                          sums=[("most", "given"), ("weight", "served")])
    level = (F.lit(words) - (F.col("given") - F.col("most"))) / (F.lit(total["weight"]) - F.col("served") + F.col("weight"))
    share = scarce.withColumn("level", level).filter("level < per_weight").agg(F.min_by("level", "per_weight")).first()[0]
    target = F.col("most").cast("double") if share is None else F.least(F.col("most").cast("double"), share * F.col("weight"))
    return weighted.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), percent: int = 150, epochs: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row.

    ``size`` counts the words of a text (null: none), and ``taken`` those that
    go into the mix, repeats included: whole epochs of the source, then
    documents by random key until its target is reached, the last one in part.
    The words taken from a source add up to its ``target``, rounded down. A null
    source is a source of its own. Rows that agree in id, source and size are
    interchangeable; apart from that, the same rows and ``seed`` give the same mix.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    sized = stored(rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size")), "text-sizes")
    ranges = isqrt(sized.count()) + 1
    ranged = sized.withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, percent, epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select("r.source", "range", "before", "source_size", "target")
    placed = ranged.alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range"))).select(
        "d.doc_id", "d.source", "d.range", "key", "size", "before", "source_size", "target")
    upto = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.sum("size").over(upto) - F.col("size")
    budget = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.col("budget") - F.col("whole") * F.col("source_size")
    taken = F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.withColumns({"start": start, "budget": budget, "whole": whole}).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
