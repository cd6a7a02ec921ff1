"""Reading the input tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailymart.sources.paths import is_folder


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under ``base``. Projections and filters applied later are
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``base`` as a stream: every file that appears in it
    becomes part of a micro-batch.

    A table kept as a folder of part files (partitioned or not) is read as that
    folder; a table kept as a single file is picked out of ``base`` by name.
    """
    path = table_path(base, name)
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when it arrives in fewer partitions than that.

    A table of a few large row groups reads as a few tasks; a per-row expensive
    step (JSON parsing, say) then runs on a few cores. Inputs that already have
    enough partitions are returned as they are, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
