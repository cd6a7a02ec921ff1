"""Daily company drops: CSV files named ``yyyy-MM-dd.csv`` with a header row.

Three ways in, all ending in the same text columns:

* ``read_daily_drop`` / ``read_drops`` read the files of a day or a range of days with
  Spark's CSV reader. Headers are read first; files with the same header share one scan.
* ``parse_drop_bodies`` parses whole file bodies held in a column (a landing
  table, or a stream of arrivals) with Python's RFC 4180 reader, one body per
  row, inside ``mapInPandas``.
* ``normalise_drop`` types rows of either kind: null markers to NULL, integer ids,
  ISO dates, and the drop's date taken from its file name.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.functions import (
    empty_to_null,
    file_date,
    file_date_text,
    integer_text,
    iso_date_text,
    null_markers_to_null,
)
from dailymart.schemas import DROP_HEADER, RAW_DROP

# Code here runs inside Python workers; ship it by value so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sentinel no file contains, so the CSV reader keeps empty fields as ''.
_NO_NULL_TEXT = "\u0000"


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
    )


def drop_headers(spark: SparkSession, root: str, start=None, end=None) -> dict[str, list[str]]:
    """The header fields of every drop under ``root`` dated ``start`` to ``end``, by file name.

    There is one file a day, so the names and headers are few. Days without a file are no
    error; a missing ``root`` is.
    """
    files = spark.read.text(root, wholetext=True, pathGlobFilter="*.csv")
    day = file_date(F.col("file_name"))
    first_line = F.split(F.regexp_replace("value", "^\ufeff", ""), "\r?\n", 2)[0]
    found = files.select(F.col("_metadata.file_name").alias("file_name"), first_line.alias("header")).where(day.isNotNull())
    if start is not None:
        found = found.where(day >= F.lit(start))
    if end is not None:
        found = found.where(day <= F.lit(end))
    return {row["file_name"]: next(csv.reader([row["header"]]), []) for row in found.collect()}


def lacks_columns(header: list[str]) -> bool:
    return not set(DROP_HEADER) <= set(header)


def read_drops(spark: SparkSession, root: str, start=None, end=None, headers: dict[str, list[str]] | None = None) -> DataFrame:
    """Every drop under ``root`` dated ``start`` to ``end`` (or those in ``headers``), as text.

    Columns are bound by their place in each file's own header, so their order, extra columns and
    names that differ in case only don't matter. Files that lack a column make the read fail.
    """
    if headers is None:
        headers = drop_headers(spark, root, start, end)
    if lacking := sorted(name for name, header in headers.items() if lacks_columns(header)):
        raise ValueError(f"columns are missing in {lacking}")
    alike: dict[tuple[str, ...], list[str]] = {}
    for name, header in sorted(headers.items()):
        alike.setdefault(tuple(header), []).append(f"{root.rstrip('/')}/{name}")
    drops = spark.createDataFrame([], RAW_DROP)
    for header, files in alike.items():
        places = T.StructType([T.StructField(f"_{n}", T.StringType()) for n in range(len(header))])
        rows = _csv_reader(spark).schema(places).csv(files)
        columns = [F.col(f"_{header.index(c)}").alias(c) for c in DROP_HEADER]
        drops = drops.unionByName(rows.select(F.col("_metadata.file_name").alias("file_name"), *columns))
    return drops


def read_daily_drop(spark: SparkSession, root: str, day) -> DataFrame | None:
    """The drop for ``day`` under ``root``; None if there is no file.

    A missing file for the day is not an error. A missing ``root`` is.
    """
    headers = drop_headers(spark, root, day, day)
    return read_drops(spark, root, headers=headers) if headers else None


def normalise_drop(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw drop rows (``file_name`` and the five text fields).

    Output: ``file_name``, ``drop_date`` and ``date_text`` from the name,
    ``id_text`` (the raw field), ``id_value`` (after null markers), ``id``
    (BIGINT or NULL), ``address``, ``city``, ``zip`` (after markers; ``zip`` only
    loses ''), ``created_text`` (after markers) and ``created_at`` (DATE), then
    the ``keep`` columns unchanged.
    """
    created = null_markers_to_null(F.col("created_at"))
    id_value = null_markers_to_null(F.col("id"))
    return raw.select(
        "file_name",
        file_date(F.col("file_name")).alias("drop_date"),
        file_date_text(F.col("file_name")).alias("date_text"),
        F.col("id").alias("id_text"),
        id_value.alias("id_value"),
        integer_text(id_value).alias("id"),
        null_markers_to_null(F.col("address")).alias("address"),
        null_markers_to_null(F.col("city")).alias("city"),
        empty_to_null(F.col("zip")).alias("zip"),
        created.alias("created_text"),
        iso_date_text(created).alias("created_at"),
        *keep,
    )


def typed_drop_rows(raw: DataFrame) -> DataFrame:
    """Typed drop rows with the drop date: the columns a merge needs."""
    return normalise_drop(raw).select("drop_date", "id", "address", "city", "zip", "created_at")


# Output of parse_drop_bodies. ``record_no`` is NULL on the single row emitted
# for an arrival without data records, so every arrival stays visible.
PARSED_BODY = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("header", T.StringType()),
        T.StructField("has_columns", T.BooleanType()),
        T.StructField("record_no", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in DROP_HEADER],
    ]
)


def split_csv_body(body: str):
    """(header line, header fields, data records) of one CSV file's text.

    A leading byte-order mark is dropped; fields may be double-quoted with
    doubled quotes inside and quoted commas or line breaks; empty lines are
    skipped. A body that breaks the format has neither header nor records.
    """
    csv.field_size_limit(sys.maxsize)
    text = body[1:] if body.startswith("\ufeff") else body
    header_line = text.split("\n", 1)[0]
    try:
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    except csv.Error:
        return "", [], []
    if not rows:
        return header_line, [], []
    return header_line, rows[0], rows[1:]


def _parse_batches(batches):
    names = [f.name for f in PARSED_BODY.fields]
    for pdf in batches:
        out = {n: [] for n in names}
        for file_name, body, landed_at in zip(pdf["file_name"], pdf["body"], pdf["landed_at"]):
            header_line, fields, records = split_csv_body(body or "")
            index = {}
            for i, name in enumerate(fields):
                index.setdefault(name, i)
            has_columns = all(c in index for c in DROP_HEADER)
            emitted = False
            if has_columns:
                for no, record in enumerate(records, start=1):
                    out["file_name"].append(file_name)
                    out["landed_at"].append(landed_at)
                    out["header"].append(header_line)
                    out["has_columns"].append(True)
                    out["record_no"].append(no)
                    for c in DROP_HEADER:
                        i = index[c]
                        out[c].append(record[i] if i < len(record) else None)
                    emitted = True
            if not emitted:
                out["file_name"].append(file_name)
                out["landed_at"].append(landed_at)
                out["header"].append(header_line)
                out["has_columns"].append(has_columns)
                out["record_no"].append(None)
                for c in DROP_HEADER:
                    out[c].append(None)
        frame = pd.DataFrame(out)
        frame["record_no"] = frame["record_no"].astype("Int32")
        yield frame


def parse_drop_bodies(arrivals: DataFrame) -> DataFrame:
    """Parse whole CSV bodies (``file_name``, ``body``, ``landed_at``) into rows.

    Each body is one row, so Spark spreads the files over tasks; columns are
    taken by header name, so order and extra columns do not matter.
    """
    return arrivals.select("file_name", "body", "landed_at").mapInPandas(_parse_batches, PARSED_BODY)


def records_of(parsed: DataFrame) -> DataFrame:
    """The data records of parsed bodies, with the drop date of the file name."""
    return parsed.where(F.col("record_no").isNotNull()).select(
        file_date(F.col("file_name")).alias("drop_date"), "file_name", *DROP_HEADER
    )
