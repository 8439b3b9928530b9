"""Skew-safe ordered scans: row numbers, running sums, previous and last known values.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. Marketplace data has hot keys (a featured ad pinned to every page,
one state holding half of the listings), so ordered work within a group is
done in three steps instead:

1. Range-partition the rows on (group keys, order). Equal sort keys land in
   the same partition and partition ``p`` holds only rows that sort before
   those of ``p + 1``, so a hot group is split over several tasks.
2. Number, sum or lag within (partition, group) with an ordinary window;
   this shuffle is on (partition id, keys) and is balanced.
3. Fix up the groups that span several partitions. Only the first and last
   group of a partition can span, so the fix-up table has at most
   ``2 * partitions`` rows and is broadcast with a proven size bound.

The range-partitioned rows are checkpointed once (to the shared
``spark.checkpoint.dir``) before they are read twice: Spark samples range
bounds per exchange, so two un-materialised reads could disagree about
which partition a row belongs to.

Global ordering (no group keys) is the same computation with one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import ensure_checkpoint_dir, shuffle_partitions

_PID = "__pid"
_RN = "__rn"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[tuple[Column | str, str]] = (),
    previous: Sequence[tuple[Column | str, str]] = (),
    carried: Sequence[tuple[str, str]] = (),
    recent: Sequence[tuple[str, str, int]] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums and previous-row values within ``keys`` in ``order``.

    ``sums`` holds ``(value, output_name)`` pairs: the sum of ``value`` over
    the group's rows up to and including this one. ``previous`` holds
    ``(value, output_name)`` pairs: ``value`` of the preceding row of the
    group, NULL for its first row. ``carried`` holds such pairs too: the last
    value that wasn't NULL in earlier rows of the group. ``recent`` holds
    ``(value, output_name, k)``: an array of the values of up to ``k`` preceding
    rows, nearest last; these may not be NULL. Group keys match NULL to NULL. ``order``
    must be a total order for the results to be repeatable; rows tied on
    every order column get consecutive positions in arbitrary order.
    """
    keys = list(keys)
    n = partitions or shuffle_partitions(df.sparkSession)
    key_sort = [F.col(k).asc_nulls_first() for k in keys]
    ensure_checkpoint_dir(df.sparkSession)
    # Range partitioning samples its input in a job of its own; keeping the
    # input while the eager checkpoint runs computes it once, not twice.
    source = df.persist()
    try:
        base = source.repartitionByRange(n, *key_sort, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(
            eager=True)
    finally:
        source.unpersist()

    w = Window.partitionBy(_PID, *keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = {_RN: F.row_number().over(w)}
    for value, out in sums:
        v = F.col(value) if isinstance(value, str) else value
        local[out] = F.sum(v).over(upto)
        local[f"__tot_{out}"] = F.sum(v).over(whole)
    for value, out in previous:
        v = F.col(value) if isinstance(value, str) else value
        local[out] = F.lag(v).over(w)
        local[f"__last_{out}"] = F.last(v).over(whole)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    for value, out in carried:
        local[out] = F.last(value, ignorenulls=True).over(earlier)
        local[f"__known_{out}"] = F.last(value, ignorenulls=True).over(whole)
    for value, out, k in recent:
        local[out] = F.collect_list(value).over(w.rowsBetween(-k, -1))
        local[f"__upto_{out}"] = F.collect_list(value).over(w.rowsBetween(1 - k, 0))
    scanned = base.withColumns(local)
    scanned = scanned.withColumns({f"__tail_{out}": F.last(f"__upto_{out}").over(whole) for _, out, _ in recent})

    # One row per (partition, group); only groups found in more than one
    # partition need a correction, and there are at most 2 * n such rows.
    carry = ([f"__tot_{out}" for _, out in sums] + [f"__last_{out}" for _, out in previous]
             + [f"__known_{out}" for _, out in carried] + [f"__tail_{out}" for _, out, _ in recent])
    per_part = scanned.filter(F.col(_RN) == 1).select(_PID, *keys, *carry)
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    wo = wk.orderBy(_PID)
    before = wo.rowsBetween(Window.unboundedPreceding, -1)
    fix_cols = {"__parts": F.count(F.lit(1)).over(wk)}
    for _, out in sums:
        fix_cols[f"__off_{out}"] = F.coalesce(F.sum(f"__tot_{out}").over(before), F.lit(0))
    for _, out in previous:
        fix_cols[f"__prev_{out}"] = F.lag(f"__last_{out}").over(wo)
    for _, out in carried:
        fix_cols[f"__old_{out}"] = F.last(f"__known_{out}", ignorenulls=True).over(before)
    for _, out, k in recent:
        # Each earlier partition of the group holds at least one of its rows.
        fix_cols[f"__more_{out}"] = F.flatten(F.collect_list(f"__tail_{out}").over(wo.rowsBetween(-k, -1)))
    fixes = (
        per_part.withColumns(fix_cols)
        .filter(F.col("__parts") > 1)
        .select(_PID, *keys, *[c for c in fix_cols if c != "__parts"])
    )
    fixes = fixes.select(*[F.col(c).alias(f"__f{c}") if c in keys or c == _PID else F.col(c) for c in fixes.columns])
    on = reduce(
        lambda a, b: a & b,
        [scanned[_PID] == fixes[f"__f{_PID}"]] + [scanned[k].eqNullSafe(fixes[f"__f{k}"]) for k in keys],
    )
    joined = scanned.join(F.broadcast(fixes), on, "left")

    out_cols = {}
    for _, out in sums:
        out_cols[out] = F.col(out) + F.coalesce(F.col(f"__off_{out}"), F.lit(0))
    for _, out in previous:
        out_cols[out] = F.when(F.col(_RN) == 1, F.col(f"__prev_{out}")).otherwise(F.col(out))
    for _, out in carried:
        out_cols[out] = F.coalesce(F.col(out), F.col(f"__old_{out}"))
    for _, out, k in recent:
        longer = F.concat(F.col(f"__more_{out}"), F.col(out))
        missing = (F.size(out) < k) & F.col(f"__more_{out}").isNotNull()
        out_cols[out] = F.when(missing, F.slice(longer, F.greatest(F.size(longer) - k + 1, F.lit(1)), k)).otherwise(F.col(out))
    result = joined.withColumns(out_cols) if out_cols else joined
    return result.select(*df.columns, *[out for _, out, *_ in [*sums, *previous, *carried, *recent]])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "row_num",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` in ``order`` (``row_number``), skew-safe."""
    numbered = ordered_scan(df, keys, order, sums=[(F.lit(1), out)], partitions=partitions)
    return numbered.withColumn(out, F.col(out).cast("int"))


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Position 1..n of every row in a total ``order`` without a single-task window."""
    return number_rows(df, [], order, out, partitions)
