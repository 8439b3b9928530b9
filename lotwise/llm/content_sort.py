"""Exact duplicates by sorting texts, with DataFrame functions only.

Sampled splitters deal the normalised texts out by range of their beginning and
hash, so equal ones stay together. Each task sorts its range, and one pass
compares neighbours in full. A text that fills much of the corpus is spread
over many ranges by a salt; its few partial results meet by digest afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that doesn't count when texts are compared.
IGNORED = " \t\n\x0b\f\r"

#: Characters of a text by which it is dealt out.
LEADING_CHARS = 16

#: Ranges that one text can be spread over.
SALTS = 64


def normalised(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in IGNORED:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id, keep_chars, group_size``.

    The row with the most code points stays, then the smallest id, null first.
    """
    rows = docs.select(
        normalised(F.col(text_col)).alias("content"), F.pmod(F.xxhash64(id_col), F.lit(SALTS)).alias("salt"),
        F.struct((-F.length(F.coalesce(text_col, F.lit("")))).alias("chars"), F.col(id_col).cast("long").alias("id")).alias("best"))
    # Splitters are sampled on the driver, so they hold the beginning and a hash instead of whole texts.
    order = ["beginning", "hash", "salt", "content"]
    keyed = rows.withColumns({"beginning": F.substring("content", 1, LEADING_CHARS), "hash": F.xxhash64("content")})
    ranges = keyed.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    parts = ranges.groupBy(*order).agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n"))
    merged = parts.select(F.sha2("content", 256).alias("text_sha256"), "best", "n").groupBy("text_sha256").agg(
        F.min("best").alias("best"), F.sum("n").alias("group_size"))
    return merged.select("text_sha256", F.col("best.id").alias("keep_id"), (-F.col("best.chars")).alias("keep_chars"), "group_size")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row, dropped ones too.

    Of rows that agree in id and text, one is marked as kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.length(F.coalesce(text_col, F.lit(""))).alias("chars"),
                       F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    counted = rows.groupBy("doc_id", "chars", "text_sha256").agg(F.count(F.lit(1)).alias("repeats"))
    joined = counted.join(text_classes(docs, id_col, text_col), "text_sha256")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    single = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
    return single.select("doc_id", "keep_id", "group_size", (stays & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = text_classes(docs, id_col, text_col).select(
        F.col("text_sha256").alias("__sha"), F.col("keep_id").alias("__id"), F.col("keep_chars").alias("__chars"))
    own = [F.sha2(normalised(F.col(text_col)), 256).eqNullSafe(F.col("__sha")), F.col(id_col).cast("long").eqNullSafe(F.col("__id")),
           F.length(F.coalesce(text_col, F.lit(""))).eqNullSafe(F.col("__chars"))]
    found = docs.join(stay, own[0] & own[1] & own[2])
    first = F.row_number().over(Window.partitionBy("__sha", "__id", "__chars").orderBy("__sha"))
    return found.withColumn("__copy", first).filter("__copy = 1").select(docs.columns)
