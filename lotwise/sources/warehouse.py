"""Layer tables in a shared folder: created when absent, appended, versioned.

Plain Parquet has no ``MERGE`` and a job must not overwrite its own input,
so tables that are rewritten from their previous state (registry, current
listings, images) are kept as versions: each run writes
``<table>/version=<run>`` from an older version and readers take the newest
committed one (Spark writes ``_SUCCESS`` when the job commits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotwise import schemas

# Layer tables and their schemas.
LAYERS: dict[str, T.StructType] = {
    "raw_listings": schemas.RAW_LISTINGS,
    "staging": schemas.STAGING,
    "daily_sink": schemas.DAILY_SINK,
    "staging_table": schemas.STAGED_SINK,
    "production_history": schemas.PRODUCTION_HISTORY,
    "current_listings": schemas.PROD_LISTINGS,
    "recent_listings": schemas.RECENT_LISTINGS,
    "listing_images": schemas.LISTING_IMAGES,
    "batch_audit": schemas.BATCH_AUDIT,
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """The layer tables of one warehouse folder, registered in a catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "lotwise"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create_tables(self, names: list[str] | None = None) -> list[str]:
        """Create the layer tables that do not exist yet; returns the table names."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
        created = []
        for name in names or list(LAYERS):
            written = self.versions(name)
            location = self.version_path(name, written[-1]) if written else self.path(name)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl(LAYERS[name])}) "
                f"USING parquet LOCATION '{location}'"
            )
            created.append(name)
        return created

    def drop_tables(self, names: list[str] | None = None) -> None:
        """Drop the tables from the catalog; their files stay where they are."""
        for name in names or list(LAYERS):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def drop_database(self) -> None:
        """Take the database with all its tables out of the catalog; the tables' files stay where they are."""
        self.drop_tables()
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}`")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append_by_name(self, name: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        cols = [f.name for f in LAYERS[name].fields]
        rows.select(*cols).write.insertInto(self.qualified(name), overwrite=False)

    def insert_by_position(self, name: str, rows: DataFrame, overwrite: bool = False) -> None:
        """Insert a query result, matching columns by position (``INSERT ... SELECT``)."""
        rows.write.insertInto(self.qualified(name), overwrite=overwrite)

    # Versions -------------------------------------------------------------

    def version_path(self, name: str, version: str) -> str:
        return f"{self.path(name)}/version={version}"

    def write_version(self, name: str, rows: DataFrame, version: str) -> str:
        """Write ``rows`` as a version of a table; rewriting the same version replaces it.

        A catalog table of that name then shows the newest version.
        """
        path = self.version_path(name, version)
        cols = [f.name for f in LAYERS[name].fields]
        rows.select(*cols).write.mode("overwrite").parquet(path)
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            newest = self.version_path(name, self.versions(name)[-1])
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{newest}'")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return path

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first (lists one folder on the driver)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = base.getFileSystem(conf)
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("version="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(leaf[len("version="):])
        return sorted(out)

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.schema(LAYERS[name]).parquet(self.version_path(name, version))

    def latest_before(self, name: str, version: str) -> str | None:
        """The newest committed version older than ``version``."""
        older = [v for v in self.versions(name) if v < version]
        return older[-1] if older else None
