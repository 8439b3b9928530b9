"""Reading the warehouse tables of a folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Known tables are read with their declared schema, so no inference runs
    and column pruning and filter push-down reach the Parquet scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
