"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from lotwise.session import work_dir


#: Rows that a Python function gets at once while a table is written; whole texts take much more memory than most rows.
BATCH_ROWS = 1000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Folders written since ``stored_alone`` began.
_ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("_ON_THE_WAY", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so later steps neither repeat nor remember its work."""
    spark = df.sparkSession
    folder, before = work_dir(spark, name), spark.conf.get(_BATCH_SETTING)
    path, written = f"{folder}/table", _ON_THE_WAY.get()
    if written is not None:
        written.append(folder)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The stored result of ``make``, without the tables that were stored on the way to it."""
    written: list[str] = []
    token = _ON_THE_WAY.set(written)
    try:
        df = make()
    finally:
        _ON_THE_WAY.reset(token)
    result, context = stored(df, name), df.sparkSession.sparkContext
    for folder in written:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result
