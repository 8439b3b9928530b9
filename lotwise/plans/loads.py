"""Loads into the warehouse's catalog tables.

Each function reads its input with an explicit schema, writes one layer
table the way its load step demands (append by name, or overwrite by
position) and returns a one-row report of what it did.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.parsing import ntz_literal
from lotwise.operators import production, staging
from lotwise.schemas import CARDS_CSV, RAW_CARDS, RAW_LISTINGS
from lotwise.sources import files
from lotwise.sources.warehouse import Warehouse


def read_landed_raw(spark: SparkSession, root: str, partitioned: bool = True) -> DataFrame:
    """Landed raw files below ``root``.

    Partitioned landings (``model_key=``/``run_date=`` folders) are read with
    partition discovery. Flat landings are read by ``.parquet`` suffix in any
    letter case, with the run date stored in the files.
    """
    if partitioned:
        fields = [f for f in RAW_LISTINGS.fields if f.name != "run_date"]
        schema = T.StructType(fields + [T.StructField("model_key", T.StringType()), T.StructField("run_date", T.DateType())])
        return spark.read.schema(schema).option("basePath", root).parquet(root).drop("model_key")
    return files.scan_by_suffix(spark, root, RAW_LISTINGS)


def load_staging_table(spark: SparkSession, wh: Warehouse, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Append the staging rows of ``raw`` to the staging table by column name; returns the load report."""
    wh.create_tables(["staging"])
    wh.append_by_name("staging", staging.load_staging(raw, run_ts))
    return staging.staging_report(raw)


def load_cards_table(spark: SparkSession, wh: Warehouse, csv_path: str, run_ts: dt.datetime,
                     model: str = "myvi") -> DataFrame:
    """Append landed card CSV rows to the staging table by column name; returns rows read and loaded."""
    cards = spark.read.schema(CARDS_CSV).option("header", "true").option("multiLine", "true").option(
        "escape", '"').csv(csv_path)
    rows = cards.withColumn("source_file", F.lit(None).cast("string")).withColumn(
        "landed_at", ntz_literal(run_ts)).select(*RAW_CARDS.fieldNames())
    wh.create_tables(["staging"])
    wh.append_by_name("staging", staging.load_cards_staging(rows, run_ts, model))
    return rows.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("state").isNotNull()).alias("rows_loaded"))


def publish_production_history(spark: SparkSession, wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Overwrite the production history table with the rows built from ``staged``, matched by position.

    A rerun replaces the table, so it never adds rows.
    """
    wh.create_tables(["production_history"])
    rows = production.build_production(staged)
    wh.insert_by_position("production_history", rows, overwrite=True)
    return wh.table("production_history").agg(F.count(F.lit(1)).alias("production_rows"))
