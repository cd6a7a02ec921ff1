"""Tables the jobs maintain, kept as Parquet in the session catalog.

* Namespaces and tables are created if absent and left alone otherwise. A warehouse
  folder outlives its session: a small file beside each table names its current
  version, and a new session's catalog picks the tables up from there.
* ``replace_table`` writes a new version and points the table at it with
  ``ALTER TABLE ... SET LOCATION``. A Parquet table cannot be overwritten by a
  query that reads it, and readers of the old version are never left with
  half-written files. Versions go to a few folders in turn, so the last ones stay for
  readers, and however many runs and sessions there are, storage stays bounded.
* ``keyed_table`` gives a table that merges change by key, bucket by bucket.
* ``overwrite_partition`` replaces one date partition with ``INSERT OVERWRITE ...
  PARTITION``, which also empties the partition when the result is empty; other
  dates are untouched. Rows are sorted by the clustering column so each
  partition's files carry tight min/max statistics for that column.

One writer per table is assumed, as with the daily schedule.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.schemas import ddl
from dailymart.sinks.keyed import KeyedTable
from dailymart.sources import paths

#: Names the current version's folder.
CURRENT = "current-version"
#: Versions of a table: the current one, and those that queries may still read.
KEPT_VERSIONS = 3


class Warehouse:
    """Catalog tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, raw: str = "raw", mart: str = "datamart"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = raw
        self.mart = mart

    # -- namespaces and definitions ---------------------------------------------
    def ensure_namespace(self, db: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")

    def ensure_table(
        self,
        db: str,
        name: str,
        schema: T.StructType,
        partition_by: str | None = None,
    ) -> str:
        """Create ``db.name`` if absent; existing rows survive. Returns its name."""
        self.ensure_namespace(db)
        table = f"`{db}`.`{name}`"
        if self.spark.catalog.tableExists(table):
            return table
        folder = f"{self.root}/{db}/{name}"
        if partition_by:
            known = paths.exists(self.spark, folder)
            self.spark.sql(f"CREATE TABLE {table} ({ddl(schema)}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{folder}'")
            if known:
                self.spark.catalog.recoverPartitions(table)
            return table
        known = paths.exists(self.spark, f"{folder}/{CURRENT}")
        location = paths.read_file(self.spark, f"{folder}/{CURRENT}") if known else f"{folder}/v-0"
        self.spark.sql(f"CREATE TABLE {table} ({ddl(schema)}) USING parquet LOCATION '{location}'")
        return table

    def keyed_table(self, db: str, name: str, schema: T.StructType, key: str) -> KeyedTable:
        """The table ``name`` that is merged by ``key``; it has no rows until it is first written."""
        return KeyedTable(self.spark, f"{self.root}/{db}/{name}", schema, key)

    def _next_version(self, db: str, name: str) -> str:
        """The folder whose turn it is."""
        folder = f"{self.root}/{db}/{name}"
        if not paths.exists(self.spark, f"{folder}/{CURRENT}"):
            return f"{folder}/v-1"  # queries may read the first one, which is empty
        number = int(paths.read_file(self.spark, f"{folder}/{CURRENT}").rpartition("-")[2])
        return f"{folder}/v-{(number + 1) % KEPT_VERSIONS}"

    # -- reads and writes --------------------------------------------------------
    def read(self, table: str | KeyedTable) -> DataFrame:
        return table.read() if isinstance(table, KeyedTable) else self.spark.table(table)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Truncate-and-load: write ``df`` as a new version, then switch to it."""
        db, name = [p.strip("`") for p in table.split(".")]
        location = self._next_version(db, name)
        columns = self.spark.table(table).columns
        df.select(*columns).write.mode("overwrite").parquet(location)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        paths.replace_file(self.spark, f"{self.root}/{db}/{name}/{CURRENT}", location.encode())
        self.spark.catalog.refreshTable(table)

    def overwrite_partition(
        self, table: str, df: DataFrame, column: str, value: _dt.date, cluster_by: str | None = None
    ) -> None:
        """Replace partition ``column = value`` of ``table`` with ``df``'s rows."""
        columns = [c for c in self.spark.table(table).columns if c != column]
        rows = df.select(*columns)
        if cluster_by:
            rows = rows.orderBy(cluster_by)
        view = f"_dailymart_rows_{uuid.uuid4().hex[:12]}"
        rows.createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = DATE'{value:%Y-%m-%d}') "
                f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(table)

    def overwrite_partitions(self, table: str, df: DataFrame, column: str, cluster_by: str | None = None) -> None:
        """Replace every partition ``df`` has rows for; other partitions stay.

        With ``cluster_by``, a large partition is written by several tasks, each with its own
        range of that column.
        """
        columns = self.spark.table(table).columns
        rows = df.select(*columns)
        if cluster_by:
            rows = rows.repartitionByRange(column, cluster_by).sortWithinPartitions(column, cluster_by)
        setting = "spark.sql.sources.partitionOverwriteMode"  # an option of the write doesn't reach a catalog table
        usual = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            rows.write.mode("overwrite").insertInto(table)
        finally:
            self.spark.conf.set(setting, usual)
        self.spark.catalog.refreshTable(table)

    def clear_partition(self, table: str, column: str, value: _dt.date) -> None:
        """Empty partition ``column = value``; nothing happens if there is none."""
        self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{column}` = DATE'{value:%Y-%m-%d}')")

    def append_partitions(self, table: str, df: DataFrame) -> None:
        columns = self.spark.table(table).columns
        df.select(*columns).write.mode("append").insertInto(table)
        self.spark.catalog.refreshTable(table)


def land_text(lines: DataFrame, root: str, day: _dt.date, column: str = "line") -> str:
    """Keep raw lines unmodified in a folder named after the day (``yyyyMMdd``).

    Returns the folder. Re-running the day replaces its folder's content.
    """
    path = f"{root.rstrip('/')}/{day:%Y%m%d}"
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
    return path
