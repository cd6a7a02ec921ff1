"""Export lines as a stream: a typed listings history, a quarantine, and counts.

``start_landing`` parses the stream once and writes one file sink partitioned by
status (history or quarantine) and export date. The file sink commits each
micro-batch once through its own log, so a restart from the checkpoint writes
no duplicates.

``start_city_counts`` keeps distinct (export, city key, id) keys in a table
partitioned by export date instead of in streaming state, so no watermark is
needed and late lines are never dropped. Each micro-batch appends only keys not
yet present (an anti-join, which also makes a replayed batch a no-op) and then
recounts just the export dates it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.functions import city_key
from dailymart.operators.counts import FRANCE, france
from dailymart.schemas import LISTING, LISTING_COLUMNS
from dailymart.sources.export import parse_export_lines, refusal_reason
from dailymart.sources.tables import spread

KEYS = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("id", T.LongType()), T.StructField("export_date", T.DateType())]
)
COUNTS = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("nb_listings", T.LongType()), T.StructField("export_date", T.DateType())]
)

LANDED = T.StructType(
    [
        *(T.StructField(f.name, f.dataType) for f in LISTING.fields),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)


def start_landing(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Stream export lines into a typed history and a quarantine of invalid lines.

    One query parses each line once and writes one file sink partitioned by
    ``status`` then ``export_date``: ``status=history`` holds the valid France
    lines (typed), ``status=quarantine`` the invalid lines (raw, with the reason).
    Valid lines of other countries are dropped.
    """
    parsed = parse_export_lines(lines)
    kept = parsed.where(~F.col("valid") | (F.col("column_19") == F.lit(FRANCE)))
    rows = kept.select(
        F.when(F.col("valid"), F.lit("history")).otherwise(F.lit("quarantine")).alias("status"),
        "export_date",
        *[F.when(F.col("valid"), F.col(c)).alias(c) for c in LISTING_COLUMNS],
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        refusal_reason().alias("reason"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status", "export_date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid France lines the landing stream has committed, typed."""
    return read_sink(spark, out_dir).where(F.col("status") == "history").select("export_date", *LISTING_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines the landing stream has committed, with the reason."""
    return read_sink(spark, out_dir).where(F.col("status") == "quarantine").select("export_date", "line", "reason")


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(counts_dir)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """What a file sink has committed (its log hides files of failed batches)."""
    return spark.read.schema(LANDED).parquet(path)


def prepare_city_counts(spark: SparkSession, keys_dir: str, counts_dir: str) -> None:
    for path, schema in ((keys_dir, KEYS), (counts_dir, COUNTS)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("export_date").parquet(path)


def _count_batch(keys_dir: str, counts_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_export_lines(spread(batch))
        keys = (
            france(parsed.where("valid"))
            .select(city_key(F.col("city")).alias("city"), "id", "export_date")
            .distinct()
            .persist()
        )
        try:
            dates = keys.select("export_date").distinct()
            known = spark.read.schema(KEYS).parquet(keys_dir).join(F.broadcast(dates), "export_date", "left_semi")
            fresh = keys.join(
                known,
                (keys["export_date"] == known["export_date"]) & (keys["id"] == known["id"]) & keys["city"].eqNullSafe(known["city"]),
                "left_anti",
            )
            fresh.write.mode("append").partitionBy("export_date").parquet(keys_dir)
            touched = spark.read.schema(KEYS).parquet(keys_dir).join(F.broadcast(dates), "export_date", "left_semi")
            counts = touched.groupBy("export_date", "city").agg(F.count(F.lit(1)).alias("nb_listings"))
            (
                counts.select("city", "nb_listings", "export_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("export_date")
                .parquet(counts_dir)
            )
        finally:
            keys.unpersist()

    return handle


def start_city_counts(lines: DataFrame, keys_dir: str, counts_dir: str, checkpoint: str, available_now: bool = True):
    """Keep distinct France listings per (export, city key) current as lines arrive."""
    prepare_city_counts(lines.sparkSession, keys_dir, counts_dir)
    writer = lines.writeStream.foreachBatch(_count_batch(keys_dir, counts_dir)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
