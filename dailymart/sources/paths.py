"""Files and folders on any storage Spark can reach, through its own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _on(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _on(spark, path)
    return fs.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, where = _on(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    fs, where = _on(spark, folder)
    return {f.getPath().getName() for f in fs.listStatus(where)} if fs.exists(where) else set()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a whole file; one that is there is replaced."""
    fs, where = _on(spark, path)
    out = fs.create(where, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def replace_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a whole file in one step: readers find the old content or the new, even after a crash."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    write_file(spark, f"{path}.next", content)
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    _, old = _on(spark, path)
    files = hadoop.FileContext.getFileContext(old.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(hadoop.Path(f"{path}.next"), old, overwrite)


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, where = _on(spark, path)
    stream = fs.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
