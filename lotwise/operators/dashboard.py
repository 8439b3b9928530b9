"""The dashboard's market tables: snapshot, price gaps, price bands, rankings.

All inputs are snapshot rows (``car_model, year, price, variant, mileage,
state, location``), typed for analysis; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import canonical_model, coerce_finite_double
from lotwise.functions.bands import BANDS_BY_MODEL, DEFAULT_BANDS, price_band_count, price_band_index, price_band_label
from lotwise.operators.ordered import global_positions
from lotwise.schemas import SNAPSHOT


def publish_snapshot(staging: DataFrame) -> DataFrame:
    """Serving snapshot: canonical model, finite-number year and price, four text columns."""
    out = staging.withColumns({
        "car_model": canonical_model("car_model"),
        "year": coerce_finite_double("year"),
        "price": coerce_finite_double("price"),
    })
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT.fields])


def select_rows(snapshot: DataFrame, model: str | None, min_year: float | None = None,
                max_year: float | None = None) -> DataFrame:
    """Rows of one model (case-sensitive) with a year in the inclusive range.

    Rows with a NULL year always drop out; an inverted range is an error.
    """
    if min_year is not None and max_year is not None and min_year > max_year:
        raise ValueError(f"min_year {min_year} is above max_year {max_year}")
    cond = F.col("year").isNotNull()
    if model is not None:
        cond = cond & (F.col("car_model") == F.lit(model))
    else:
        cond = cond & F.col("car_model").isNotNull()
    if min_year is not None:
        cond = cond & (F.col("year") >= F.lit(float(min_year)))
    if max_year is not None:
        cond = cond & (F.col("year") <= F.lit(float(max_year)))
    return snapshot.filter(cond)


def _price_gap(rows: DataFrame, keys: list[str], min_sample: int) -> DataFrame:
    if not 1 <= min_sample <= 50:
        raise ValueError("min_sample must be between 1 and 50")
    # Partial aggregation first: a state holding half of the rows is absorbed
    # map-side; the window then runs over one small row per (state, year).
    whole_years = rows.withColumn("year", F.col("year").try_cast("int")).filter("year is not null")
    per = whole_years.groupBy(*keys, "state", "year").agg(
        F.sum("price").alias("__sum"),
        F.count("price").alias("n_prices"),
        F.stddev_samp("price").alias("std_price"),
    )
    w = Window.partitionBy(*keys, "year")
    per = per.withColumn("national_mean", F.try_divide(F.sum("__sum").over(w), F.sum("n_prices").over(w)))
    out = per.filter(F.col("state").isNotNull() & (F.col("n_prices") >= min_sample))
    mean = F.col("__sum") / F.col("n_prices")
    return out.select(
        *keys, "state", "year", mean.alias("mean_price"), "n_prices",
        "std_price", "national_mean", (mean - F.col("national_mean")).alias("price_diff"),
    )


def regional_price_gap(snapshot: DataFrame, model: str = "Myvi", min_year: float | None = None,
                       max_year: float | None = None, min_sample: int = 5) -> DataFrame:
    """Each state's mean price per manufacturing year against the national mean of that year.

    The national mean covers all selected rows of the year, NULL states
    included, and is taken before the minimum-sample filter.
    """
    return _price_gap(select_rows(snapshot, model, min_year, max_year), [], min_sample)


def regional_price_gap_all_models(snapshot: DataFrame, min_sample: int = 5) -> DataFrame:
    """The price gap of every model at once, over all years."""
    return _price_gap(select_rows(snapshot, None), ["car_model"], min_sample)


def _band_matrix(rows: DataFrame, keys: list[str], y: str) -> DataFrame:
    # One pass of conditional counts per group, then unpivot to one row per
    # band: every group gets every band (zero counts included) without a join.
    # ``__nb`` (bands of the group's model) depends only on the model.
    banded = rows.filter(F.col(y).isNotNull()).withColumn("__b", price_band_index("price", F.col("__nb")))
    counts = banded.groupBy(*keys, "__nb", F.col(y).alias("y_value")).agg(
        *[F.count_if(F.col("__b") == i).alias(f"__c{i}") for i in range(1, DEFAULT_BANDS + 1)]
    )
    cells = F.array(*[
        F.struct(F.lit(i).alias("band_idx"), F.col(f"__c{i}").alias("n")) for i in range(1, DEFAULT_BANDS + 1)
    ])
    exploded = counts.select(*keys, "__nb", "y_value", F.inline(F.slice(cells, 1, F.col("__nb"))))
    label = price_band_label("band_idx", F.col("__nb"))
    return exploded.select(*keys, "y_value", "band_idx", label.alias("price_range"), F.col("n").cast("bigint"))


def price_band_heatmap(snapshot: DataFrame, model: str = "Myvi", y: str = "state", min_year: float | None = None,
                       max_year: float | None = None) -> DataFrame:
    """Dense count matrix of ``y`` (state or variant) by price band for one model."""
    if y not in ("state", "variant"):
        raise ValueError("y must be 'state' or 'variant'")
    rows = select_rows(snapshot, model, min_year, max_year)
    return _band_matrix(rows.withColumn("__nb", F.lit(BANDS_BY_MODEL.get(model, DEFAULT_BANDS))), [], y)


def price_band_heatmap_all_models(snapshot: DataFrame) -> DataFrame:
    """The state-by-band matrix of every model, each model with its own bands."""
    rows = select_rows(snapshot, None).withColumn("__nb", price_band_count("car_model"))
    return _band_matrix(rows, ["car_model"], "state")


def state_leaderboard(snapshot: DataFrame, model: str = "Myvi", min_year: float | None = None,
                      max_year: float | None = None) -> DataFrame:
    """States by number of selected rows (NULL prices included), with the largest count."""
    rows = select_rows(snapshot, model, min_year, max_year).filter(F.col("state").isNotNull())
    counts = rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_positions(counts, [F.col("n").desc(), F.col("state").asc()], "rank_pos")
    top = counts.agg(F.max("n").alias("max_count")).withColumn("__one", F.lit(1))
    # The right side is one aggregated row.
    joined = ranked.withColumn("__one", F.lit(1)).join(F.broadcast(top), "__one")
    return joined.select("state", "n", "rank_pos", "max_count")


def model_menu(rows: DataFrame) -> DataFrame:
    """Models in reverse order of first appearance; the first model to appear is the default.

    ``rows`` carries ``car_model`` and ``seen``, the observation time.
    """
    first = rows.filter(F.col("car_model").isNotNull()).groupBy("car_model").agg(F.min("seen").alias("__first"))
    ranked = global_positions(first, [F.col("__first").desc_nulls_last(), F.col("car_model").desc()], "menu_pos")
    n = first.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    joined = ranked.withColumn("__one", F.lit(1)).join(F.broadcast(n), "__one")
    return joined.select("car_model", "menu_pos", (F.col("menu_pos") == F.col("__n")).alias("is_default"))


def year_domain(snapshot: DataFrame) -> DataFrame:
    """Every whole year from the newest down to the oldest, gaps included; ``pos`` 1 is the newest.

    A year outside the range of an integer counts as missing.
    """
    year = F.col("year").try_cast("int")
    bounds = snapshot.agg(F.max(year).alias("hi"), F.min(year).alias("lo"))
    # In steps of a thousand years first, so a wrong year makes no huge array.
    spans = bounds.select("hi", "lo", F.explode(F.sequence("hi", "lo", F.lit(-1000))).alias("top"))
    years = spans.select("hi", F.explode(F.sequence("top", F.greatest("lo", F.col("top") - 999), F.lit(-1))).alias("year"))
    return years.select(F.col("year").cast("int"), (F.col("hi") - F.col("year") + 1).cast("int").alias("pos"))
