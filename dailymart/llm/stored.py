"""Intermediate results as tables in the cluster's shared folder, and rows that needn't move to be joined with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailymart.session import new_run_dir

MARKS = 1 << 24


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, written once and read back. Like a checkpoint it cuts the lineage and
    survives lost executors, but columns are compressed, which suits many small rows."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, so that few have to be moved to be joined.

    Wanted keys leave a mark at the place that their hash gives, one of ``MARKS``, in words of 64.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_marks"))
    return rows.join(F.broadcast(marks), word == F.col("_word")).where(F.getbit("_marks", bit) == 1).select(*rows.columns)
