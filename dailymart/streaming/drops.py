"""Merging company drop files into the companies table as they land.

Arrivals are rows of (``file_name``, ``body``, ``landed_at``) from any streaming
source: a landing folder read whole-file (``read_arrivals``), or a table that
grows. Each micro-batch is handled by ``foreachBatch`` with the batch operators:

1. parse the bodies and check every arrival (header, then the load rules);
2. record each arrival's verdict under the micro-batch id;
3. fold the rows of accepted files into the companies table, which remembers for each
   row the drop it is from; only buckets that hold ids of the file are rewritten;
4. optionally move the per-city customer counts by what the batch changed (``read_arrivals``
   gives one file to a batch), and copy rejected files, byte for byte, to a quarantine folder.

The work for a file grows with the file, not with the table or with what came before it. The
stream's checkpoint remembers which arrivals were processed. A batch that broke off runs again
from the tables as it found them, and a late or re-landed file gives the same table
as files in date order, because the fold depends only on the set of accepted rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.operators.checks import first_reason
from dailymart.functions import city_key
from dailymart.operators.counts import distinct_per_city, move_counts
from dailymart.operators.merge import fold_start, fold_step
from dailymart.schemas import COMPANIES, COMPANY_COLUMNS, DROP_HEADER
from dailymart.sinks.keyed import KeyedTable
from dailymart.sinks.warehouse import Warehouse
from dailymart.sources.drops import normalise_drop, parse_drop_bodies
from dailymart.sources.paths import write_file

EXPECTED_HEADER = ",".join(DROP_HEADER)

CITY_COUNTS = T.StructType([T.StructField("city", T.StringType()), T.StructField("nb_customers", T.LongType())])

ARRIVAL_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
# The companies table with the drop that each row is from.
FOLDED = T.StructType(
    [
        *COMPANIES.fields,
        T.StructField("drop_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("from_start", T.BooleanType()),
    ]
)


def read_arrivals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Whole CSV files landing under ``landing_dir`` as a stream of arrivals, one
    file per micro-batch in modification-time order."""
    raw = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def arrival_verdicts(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdict per arrival, typed rows of every arrival) for a batch of arrivals.

    The first failing rule names the reason: 'header' when the header line, after
    a byte-order mark, is not exactly the expected one; then the load rules.
    """
    parsed = parse_drop_bodies(arrivals)
    keys = ["file_name", "landed_at"]
    per_arrival = parsed.groupBy(*keys).agg(
        F.first("header").alias("header"),
        F.count("record_no").alias("n_rows"),
    )
    records = parsed.where(F.col("record_no").isNotNull()).select(*keys, *DROP_HEADER)
    norm = normalise_drop(records, keep=("landed_at",))
    rule = first_reason(norm, keys)
    verdicts = per_arrival.join(rule, keys, "left").select(
        *keys,
        F.when(F.col("header") != F.lit(EXPECTED_HEADER), F.lit("header")).otherwise(F.col("reason")).alias("reason"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    ).withColumn("accepted", F.col("reason").isNull())
    return verdicts.select(*[f.name for f in ARRIVAL_LOG.fields]), norm


def quarantine_files(rejected: DataFrame, root: str) -> None:
    """Copy rejected arrivals' bodies, unchanged, to ``root/<landed_at>/<file_name>``.

    Rejected files are few and small, so they go through the driver one at a time, which
    reaches every storage that Spark does. Writing an arrival again rewrites the same bytes.
    """
    for row in rejected.select("file_name", "landed_at", "body").toLocalIterator():
        path = f"{root}/{row['landed_at']:%Y%m%dT%H%M%S%f}/{row['file_name']}"
        write_file(rejected.sparkSession, path, (row["body"] or "").encode())


@dataclass
class DropStreamTables:
    """Where a drop stream keeps its results."""

    folded: KeyedTable | None
    counts: KeyedTable | None
    arrivals_dir: str
    quarantine_dir: str | None

    def companies(self) -> DataFrame:
        """The companies table as it is now."""
        return self.folded.read().select(*COMPANY_COLUMNS)


def prepare_drop_stream(
    warehouse: Warehouse, start: DataFrame | None, with_counts: bool = False, quarantine: bool = False
) -> DropStreamTables:
    """Create the stream's tables once; ``start`` is the companies table before
    the first arrival. Without it, the stream only checks what arrives.

    Preparing again (a restart) leaves the tables as they are.
    """
    tables = DropStreamTables(
        folded=warehouse.keyed_table(warehouse.raw, "streamed_companies", FOLDED, "id") if start is not None else None,
        counts=warehouse.keyed_table(warehouse.mart, "customers_per_city", CITY_COUNTS, "city") if with_counts else None,
        arrivals_dir=f"{warehouse.root}/stream/arrivals",
        quarantine_dir=f"{warehouse.root}/stream/quarantine" if quarantine else None,
    )
    warehouse.spark.createDataFrame([], ARRIVAL_LOG).write.mode("overwrite").parquet(f"{tables.arrivals_dir}/batch_id=-1")
    if tables.folded and not tables.folded.exists():
        tables.folded.replace(fold_start(start))
    if tables.counts and not tables.counts.exists():
        tables.counts.replace(distinct_per_city(tables.companies(), "nb_customers"))
    return tables


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _handle_batch(tables: DropStreamTables):
    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("file_name", "body", "landed_at").persist()
        verdicts, norm = arrival_verdicts(arrivals)
        held = [arrivals, verdicts.persist()]
        try:
            verdicts.write.mode("overwrite").parquet(f"{tables.arrivals_dir}/batch_id={batch_id}")
            if tables.quarantine_dir:
                rejected = arrivals.join(verdicts.where(~F.col("accepted")), ["file_name", "landed_at"], "left_semi")
                quarantine_files(rejected, tables.quarantine_dir)
            if not tables.folded:
                return
            good = verdicts.where("accepted AND n_rows > 0").select("file_name", "landed_at")
            rows = norm.join(F.broadcast(good), ["file_name", "landed_at"], "left_semi")  # one row for each file
            rows = rows.select("id", "address", "city", "zip", "drop_date", "landed_at").persist()
            held.append(rows)
            tables.folded.begin(f"batch {batch_id}")
            if not tables.counts:
                tables.folded.merge(rows, fold_step)
                return
            tables.counts.begin(f"batch {batch_id}")
            fold_with_counts(tables, rows)
        finally:
            for frame in held:
                frame.unpersist()

    return handle


def fold_with_counts(tables: DropStreamTables, rows: DataFrame) -> None:
    """Fold accepted rows into the companies table and move the counts of the cities that they change."""
    ids, buckets = rows.select("id"), tables.folded.buckets_of(rows)
    before = tables.folded.read(buckets)
    tables.folded.merge(rows, fold_step)
    after = tables.folded.read(buckets)

    def counted(table: DataFrame, sign: int) -> DataFrame:
        return table.join(ids, "id", "left_semi").select(city_key(F.col("city")).alias("city"), F.lit(sign).cast("bigint").alias("nb_customers"))

    moves = counted(after, 1).unionByName(counted(before, -1)).groupBy("city").agg(F.sum("nb_customers").alias("nb_customers"))
    tables.counts.merge(moves.where("nb_customers <> 0"), move_counts)


def run_drop_stream(arrivals: DataFrame, tables: DropStreamTables, checkpoint: str, available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    writer = arrivals.writeStream.foreachBatch(_handle_batch(tables)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
