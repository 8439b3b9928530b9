"""Data-quality rules, quarantine and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import first_image, parse_price

# Allowed audit statuses (case-sensitive).
ALLOWED_STATUSES = ("Success", "Failed", "Pending")

# Column length limits of the production table, in characters.
SHORT_LIMIT = 20
LONG_LIMIT = 80
SHORT_COLUMNS = ("listing_id", "car_model", "variant", "transmission", "color", "state")
LONG_COLUMNS = ("title", "location")
REQUIRED_COLUMNS = ("listing_id", "listing_image", "price", "url", "car_model")

# Rules whose violations stop the publish step.
BLOCKING_RULES = ("duplicate_key", "null_listing_id", "null_car_model", "bad_status")


def row_rules(rows: DataFrame) -> dict[str, Column]:
    """Row-level rules on staged rows: rule name -> condition that marks a violation.

    ``rows`` are staged rows with ``car_model`` and ``image``.
    """
    rules: dict[str, Column] = {}
    for c in REQUIRED_COLUMNS:
        value = first_image("image") if c == "listing_image" else F.col(c)
        rules[f"null_{c}"] = value.isNull()
    for c in SHORT_COLUMNS:
        rules[f"long_{c}"] = F.coalesce(F.char_length(c) > SHORT_LIMIT, F.lit(False))
    for c in LONG_COLUMNS:
        rules[f"long_{c}"] = F.coalesce(F.char_length(c) > LONG_LIMIT, F.lit(False))
    rules["bad_price"] = F.col("price").isNotNull() & parse_price("price").isNull()
    return rules


def bad_status(col: Column | str = "status") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.isin(*ALLOWED_STATUSES)


def quality_report(staged: DataFrame, audit: DataFrame) -> DataFrame:
    """Violation count of every declared rule, zero counts included.

    All row rules are counted in one aggregation over the staged rows; the
    key rule compares rows with distinct (listing_id, extracted_date) pairs,
    NULLs equal.
    """
    rules = row_rules(staged)
    counts = staged.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(c).alias(n) for n, c in rules.items()])
    distinct_keys = staged.select("listing_id", "extracted_date").distinct().agg(F.count(F.lit(1)).alias("__keys"))
    audit_counts = audit.agg(F.count(F.lit(1)).alias("__audit_rows"), F.count_if(bad_status()).alias("bad_status"))
    # Three one-row aggregates side by side.
    one = (
        counts.withColumn("__one", F.lit(1))
        .join(F.broadcast(distinct_keys.withColumn("__one", F.lit(1))), "__one")
        .join(F.broadcast(audit_counts.withColumn("__one", F.lit(1))), "__one")
    )
    cells = [F.struct(F.lit("duplicate_key").alias("rule"), F.lit("staging").alias("checked_table"),
                      (F.col("__rows") - F.col("__keys")).alias("violations"), F.col("__rows").alias("rows_checked"))]
    cells += [F.struct(F.lit(n).alias("rule"), F.lit("staging").alias("checked_table"), F.col(n).alias("violations"),
                       F.col("__rows").alias("rows_checked")) for n in rules]
    cells.append(F.struct(F.lit("bad_status").alias("rule"), F.lit("batch_audit").alias("checked_table"),
                          F.col("bad_status").alias("violations"), F.col("__audit_rows").alias("rows_checked")))
    out = one.select(F.inline(F.array(*cells)))
    return out.select("rule", "checked_table", F.col("violations").cast("bigint"), F.col("rows_checked").cast("bigint"))


def blocking_violations(report: DataFrame) -> DataFrame:
    """Report rows of blocking rules that have violations."""
    return report.filter(F.col("rule").isin(*BLOCKING_RULES) & (F.col("violations") > 0))


def assert_publishable(report: DataFrame) -> None:
    """Raise when a blocking rule has violations (collects at most one row per rule)."""
    bad = blocking_violations(report).collect()
    if bad:
        raise ValueError("blocking quality rules violated: " + ", ".join(f"{r.rule}={r.violations}" for r in bad))


def with_reasons(staged: DataFrame) -> DataFrame:
    """Staged rows with ``reasons``: the sorted names of the row rules each breaks."""
    rules = row_rules(staged)
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(rules.items())])))
    return staged.withColumn("reasons", reasons)


def split_rejects(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected rows with reasons); together they are all staged rows."""
    tagged = with_reasons(staged)
    bad = F.size("reasons") > 0
    return tagged.filter(~bad).drop("reasons"), tagged.filter(bad)


def column_profile(table: DataFrame) -> DataFrame:
    """Type, non-NULL count and row count of every column, in schema order."""
    fields = table.schema.fields
    agg = table.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}")
                                                         for i, f in enumerate(fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                      F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"__c{i}").alias("non_null"),
                      F.col("__rows").alias("row_count")) for i, f in enumerate(fields)]
    out = agg.select(F.inline(F.array(*cells)))
    return out.select("column_name", F.col("position").cast("int"), "data_type", F.col("non_null").cast("bigint"),
                      F.col("row_count").cast("bigint"))
