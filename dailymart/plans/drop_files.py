"""Whole drop files as they land in the bucket, in batch and as a stream.

Queries take ``(spark, base)`` where ``base`` holds ``drop_files`` (one row per
arrival: file name, whole body, landing time) and, for the streams, the
``companies`` and ``company_drops`` tables that give the table before April.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.functions import file_date
from dailymart.operators import checks
from dailymart.operators.merge import fold_drops
from dailymart.operators.monitoring import customers_per_city_over_time
from dailymart.plans.companies import companies_table
from dailymart.plans.runs import run_warehouse
from dailymart.schemas import COMPANY_COLUMNS, DROP_HEADER
from dailymart.session import cut_lineage
from dailymart.sinks.warehouse import Warehouse
from dailymart.sources.drops import drop_headers, lacks_columns, normalise_drop, parse_drop_bodies, read_drops, records_of
from dailymart.sources.paths import write_file
from dailymart.sources.tables import read_table, stream_table
from dailymart.streaming.drops import prepare_drop_stream, read_log, run_drop_stream

#: Files that a merge left out, with the rows that break a rule; NULL when columns are missing.
REJECTIONS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("violating_rows", T.LongType())])


def parse_drop_files(spark: SparkSession, base: str) -> DataFrame:
    """Data records of every distinct landed file, by header name, as text."""
    files = read_table(spark, base, "drop_files").dropDuplicates(["file_name", "body"])
    files = files.select("file_name", "body", F.lit(None).cast("timestamp_ntz").alias("landed_at"))
    return records_of(parse_drop_bodies(files))


def drop_arrival_order(spark: SparkSession, base: str) -> DataFrame:
    """Each arrival's lag after its date, its arrival number, whether a re-landing
    repeats the first body, and whether a later-dated file landed before it.

    The "later file landed earlier" test uses one row per drop date: the
    earliest landing among later dates, by a suffix window over those rows.
    """
    arrivals = read_table(spark, base, "drop_files").withColumn("drop_date", file_date(F.col("file_name")))
    per_file = Window.partitionBy("file_name").orderBy("landed_at")
    numbered = arrivals.select(
        "file_name", "landed_at", "drop_date", "body",
        (F.timestamp_diff("MICROSECOND", F.col("drop_date").cast("timestamp_ntz"), F.col("landed_at")) / F.lit(3.6e9)).alias("lag_hours"),
        F.row_number().over(per_file).cast("int").alias("arrival_no"),
        F.first("body").over(per_file).alias("_first_body"),
    )
    per_day = arrivals.groupBy("drop_date").agg(F.min("landed_at").alias("_first_landing"))
    later = Window.orderBy("drop_date").rowsBetween(1, Window.unboundedFollowing)
    earliest_later = per_day.select("drop_date", F.min("_first_landing").over(later).alias("_later_min"))
    joined = numbered.join(F.broadcast(earliest_later), "drop_date", "left")
    return joined.select(
        "file_name", "landed_at", "drop_date", "lag_hours", "arrival_no",
        F.when(F.col("arrival_no") > 1, F.col("body") == F.col("_first_body")).alias("same_body"),
        F.coalesce(F.col("_later_min") < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
    )


DROP_ARRIVAL_ORDER_SQL = r"""
WITH a AS (SELECT *, CAST(strptime(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d') AS DATE) AS drop_date
           FROM drop_files)
SELECT file_name, landed_at, drop_date,
  epoch_us(landed_at - CAST(drop_date AS TIMESTAMP)) / 3.6e9 AS lag_hours,
  CAST(row_number() OVER w AS INTEGER) AS arrival_no,
  CASE WHEN row_number() OVER w > 1 THEN body = first(body) OVER w END AS same_body,
  EXISTS (SELECT 1 FROM a b WHERE b.drop_date > a.drop_date AND b.landed_at < a.landed_at) AS out_of_order
FROM a WINDOW w AS (PARTITION BY file_name ORDER BY landed_at)
"""


def _companies_before_stream(spark: SparkSession, base: str) -> DataFrame:
    norm = normalise_drop(read_table(spark, base, "company_drops"))
    return fold_drops(read_table(spark, base, "companies"), checks.accepted_rows(norm))


def _run(spark: SparkSession, base: str, label: str, warehouse: Warehouse | None, with_counts=False, quarantine=False):
    wh = warehouse or run_warehouse(spark, label)
    start = None if quarantine else _companies_before_stream(spark, base)
    tables = prepare_drop_stream(wh, start, with_counts, quarantine)
    run_drop_stream(stream_table(spark, base, "drop_files"), tables, f"{wh.root}/checkpoints/{label}")
    return tables


def stream_company_upsert(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge drop files into companies as they land; returns the final table.

    The table before the stream is every accepted daily drop folded into
    ``companies``. Rejected arrivals are recorded with their reason.
    """
    return _run(spark, base, "stream_company_upsert", warehouse).companies()


def stream_drop_quarantine(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rejected arrivals with the first reason; each is copied unchanged to the
    run's quarantine folder and never merged."""
    tables = _run(spark, base, "stream_drop_quarantine", warehouse, quarantine=True)
    log = read_log(spark, tables.arrivals_dir)
    return log.where(~F.col("accepted")).select("file_name", "landed_at", "reason")


def stream_city_customer_counts(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per-city customer counts kept current while drop files land; the counts
    after the last arrival."""
    return _run(spark, base, "stream_city_customer_counts", warehouse, with_counts=True).counts.read()


# -- a month of drops at once --------------------------------------------------------


def _month(spark: SparkSession, base: str) -> tuple[dt.date, dt.date]:
    """First and last day of the months that the drop files are dated in."""
    day = file_date(F.col("file_name"))
    return read_table(spark, base, "drop_files").agg(F.min(F.trunc(day, "month")).cast("date"), F.max(F.last_day(day))).first()


def _latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """The newest arrival of each file name."""
    newest = F.max_by(F.struct("body", "landed_at"), "landed_at").alias("a")
    return arrivals.groupBy("file_name").agg(newest).select("file_name", "a.*")


def fill_drop_folder(arrivals: DataFrame, folder: str) -> None:
    """Put the newest arrival of each name into ``folder``, unchanged.

    There is one file a day, so they pass through the driver one at a time.
    """
    for row in _latest_arrivals(arrivals).toLocalIterator():
        write_file(arrivals.sparkSession, f"{folder}/{row['file_name']}", row["body"].encode())


@dataclass
class FolderDrops:
    """Rows of the stored daily drops and of those in a folder, with the verdict on each file."""

    norm: DataFrame
    status: DataFrame

    def accepted(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Rows of accepted files, dated ``first`` to ``last``."""
        rows = checks.accepted_rows(self.norm, self.status)
        rows = rows if first is None else rows.where(F.col("drop_date") >= F.lit(first))
        return rows if last is None else rows.where(F.col("drop_date") <= F.lit(last))


def load_folder(wh: Warehouse, earlier: DataFrame, folder: str, first: dt.date, last: dt.date, since: dt.date) -> FolderDrops:
    """Read the drops in ``folder`` dated ``first`` to ``last`` after the ``earlier`` ones.

    Files from ``since`` on that lack a column or break a load rule are listed in ``drop_rejections``.
    """
    spark = wh.spark
    headers = drop_headers(spark, folder, first, last)
    unreadable = [(name, None) for name, header in headers.items() if lacks_columns(header) and name >= f"{since:%Y-%m-%d}"]
    drops = read_drops(spark, folder, headers={n: h for n, h in headers.items() if not lacks_columns(h)})
    norm = cut_lineage(normalise_drop(earlier.select("file_name", *DROP_HEADER).unionByName(drops)))
    status = cut_lineage(checks.drop_batch_status(norm))
    broken = status.where(~F.col("accepted") & (F.col("drop_date") >= F.lit(since))).select("file_name", "violating_rows")
    rejections = wh.ensure_table(wh.raw, "drop_rejections", REJECTIONS)
    wh.replace_table(rejections, broken.unionByName(spark.createDataFrame(unreadable, REJECTIONS)))
    return FolderDrops(norm, status)


def drop_folder_merge(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Read a month of daily CSV drops from a shared folder and merge the accepted
    ones into companies; returns the table.

    Days without a file are skipped. A file that lacks a column or breaks a load
    rule is listed in ``drop_rejections`` and changes nothing.
    """
    wh = warehouse or run_warehouse(spark, "drop_folder_merge")
    folder = f"{wh.root}/drops"
    fill_drop_folder(read_table(spark, base, "drop_files"), folder)
    first, last = _month(spark, base)
    drops = load_folder(wh, read_table(spark, base, "company_drops"), folder, first, last, since=first)
    table = companies_table(wh)
    table.replace(fold_drops(read_table(spark, base, "companies"), drops.accepted()))
    return table.read()


def company_change_feed(
    spark: SparkSession,
    base: str,
    start: dt.date = dt.date(2024, 4, 8),
    end: dt.date = dt.date(2024, 4, 21),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """What the drops dated ``start`` to ``end`` changed in companies, for a system that keeps a copy.

    One row for each company that is new (``insert``) or differs (``update``), as it stands after the
    last of these drops; writing the rows over the copy by id brings it up to date. Only companies
    in these drops are looked at. Rejected files of the range are listed in ``drop_rejections``.
    """
    wh = warehouse or run_warehouse(spark, "company_change_feed")
    folder = f"{wh.root}/drops"
    fill_drop_folder(read_table(spark, base, "drop_files"), folder)
    first, _ = _month(spark, base)
    drops = load_folder(wh, read_table(spark, base, "company_drops"), folder, min(first, start), end, since=start)
    changes = drops.accepted(first=start)
    ids = changes.select("id").distinct()
    known, earlier = (df.join(ids, "id", "left_semi") for df in (read_table(spark, base, "companies"), drops.accepted(last=start - dt.timedelta(days=1))))
    before = cut_lineage(fold_drops(known, earlier))
    after = fold_drops(before, changes)
    old = before.select("id", F.struct(*COMPANY_COLUMNS[1:]).alias("_old"))
    both = after.join(old, "id", "left").where(~F.col("_old").eqNullSafe(F.struct(*COMPANY_COLUMNS[1:])))
    change = F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change")
    return both.select("id", change, *COMPANY_COLUMNS[1:])


def late_drop_corrections(spark: SparkSession, base: str) -> DataFrame:
    """City counts that were published wrong because a drop file landed after its run.

    The run for a day reads that day's file at noon of the next day. Counts from the
    files as they were then are compared with counts from the newest files, for each
    day of the month.
    """
    first, last = _month(spark, base)
    dates = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("snapshot_date"))
    files, companies = read_table(spark, base, "drop_files"), read_table(spark, base, "companies")
    before = checks.accepted_rows(normalise_drop(read_table(spark, base, "company_drops")))
    run_at = F.date_add(file_date(F.col("file_name")), 1).cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")

    def counts(arrivals: DataFrame) -> DataFrame:
        norm = cut_lineage(normalise_drop(records_of(parse_drop_bodies(_latest_arrivals(arrivals)))))
        return customers_per_city_over_time(companies, before.unionByName(checks.accepted_rows(norm)), dates)

    none = F.lit(None).cast("bigint")
    published = counts(files.where(F.col("landed_at") <= run_at)).withColumn("corrected", none)
    corrected = counts(files).withColumn("corrected", F.col("nb_customers")).withColumn("nb_customers", none)
    both = published.unionByName(corrected).groupBy("snapshot_date", "city")
    found = both.agg(F.max("nb_customers").alias("nb_published"), F.max("corrected").alias("nb_corrected"))
    return found.where(~F.col("nb_published").eqNullSafe(F.col("nb_corrected")))
