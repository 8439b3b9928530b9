"""A learned fair asking price and the deals it exposes.

A hedonic model in log-price space: car model, variant, transmission and
state as hashed one-hot features (NULL is a value of its own), plus age and
mileage, fitted with Spark ML's distributed linear regression. Log
space makes effects multiplicative (a year of age costs a share of the
price), which keeps every prediction positive.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import ensure_checkpoint_dir

CATEGORICAL = ("dim_car_model", "dim_variant", "transmission", "dim_state")
NUMERIC = ("fct_year", "fct_mileage")


def model_rows(current: DataFrame) -> DataFrame:
    """Current listings usable for the price model, with a hold-out flag.

    Rows whose listing id ends in ``0`` are held out from training.
    """
    rows = current.filter(F.col("fct_price").isNotNull() & (F.col("fct_price") > 0) & F.col("fct_year").isNotNull()
                          & F.col("fct_mileage").isNotNull())
    return rows.withColumn("in_holdout", F.coalesce(F.col("listing_id").endswith("0"), F.lit(False)))


def _features(rows: DataFrame) -> DataFrame:
    out = rows
    for c in CATEGORICAL:
        value = F.when(F.col(c).isNull(), F.lit("<null>")).when(F.col(c) == "", F.lit("<blank>"))
        out = out.withColumn(f"__cat_{c}", value.otherwise(F.concat(F.lit("="), F.col(c))))
    return out.withColumns({
        "__age": F.col("fct_year").cast("double"),
        "__km": F.log1p(F.greatest(F.col("fct_mileage").cast("double"), F.lit(0.0))),
        "__km_raw": F.col("fct_mileage").cast("double") / F.lit(100000.0),
        "__label": F.log(F.col("fct_price").cast("double")),
    })


def fit_price_model(train: DataFrame, reg: float = 0.01, slots: int = 1 << 18):
    """Fit the log-price pipeline on training rows; returns the fitted pipeline model.

    Features are hashed into ``slots`` features, so the number of categories has no
    limit and none of them passes through the driver.
    """
    hasher = FeatureHasher(inputCols=[f"__cat_{c}" for c in CATEGORICAL] + ["__age", "__km", "__km_raw"],
                           outputCol="__x", numFeatures=slots)
    lr = LinearRegression(featuresCol="__x", labelCol="__label", predictionCol="__pred", regParam=reg,
                          elasticNetParam=0.0, solver="l-bfgs")
    return Pipeline(stages=[hasher, lr]).fit(train)


def fair_price_model(current: DataFrame) -> DataFrame:
    """Predicted fair price of every usable current listing, trained on the non-held-out rows.

    The feature rows are checkpointed once (to the shared checkpoint folder)
    because fitting reads them several times.
    """
    ensure_checkpoint_dir(current.sparkSession)
    rows = _features(model_rows(current)).checkpoint()
    fitted = fit_price_model(rows.filter(~F.col("in_holdout")))
    scored = fitted.transform(rows)
    return scored.select("listing_id", "fct_price", F.exp("__pred").alias("predicted_price"), "in_holdout")


def underpriced_listings(fair: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Listings asking at most ``threshold`` times their predicted fair price."""
    rows = fair.filter(F.col("fct_price").cast("double") <= F.lit(threshold) * F.col("predicted_price"))
    return rows.select("listing_id", "fct_price", "predicted_price",
                       (F.lit(1.0) - F.col("fct_price").cast("double") / F.col("predicted_price")).alias("discount"))
