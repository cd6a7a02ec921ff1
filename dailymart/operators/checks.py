"""Load rules for daily drops, reported as DataFrames of violations.

Rules per row (after null markers):

* ``required``: the id is missing;
* ``not_integer``: the id is present but not a base-10 integer;
* ``duplicate``: the integer id occurs in more than one row of the same file;
* ``wrong_date``: ``created_at`` is missing or is not exactly the file's date.

Any violation rejects the whole file. Rows are first collapsed into groups of
identical (file, raw id, flags), so repeated rows and a hot id cost one group,
and the duplicate count is a window over those small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions import file_date

RULES = ("required", "not_integer", "duplicate", "wrong_date")


def drop_rule_groups(norm: DataFrame) -> DataFrame:
    """Rows of normalised drops collapsed to (file, raw id, id, flags) with a count.

    Adds ``n`` (rows in the group) and the four boolean rule flags.
    """
    flags = norm.select(
        "file_name",
        "id_text",
        "id",
        F.col("id_value").isNull().alias("required"),
        (F.col("id_value").isNotNull() & F.col("id").isNull()).alias("not_integer"),
        (
            F.col("created_text").isNull()
            | F.col("date_text").isNull()
            | (F.col("created_text") != F.col("date_text"))
        ).alias("wrong_date"),
    )
    groups = flags.groupBy("file_name", "id_text", "id", "required", "not_integer", "wrong_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Malformed ids have no value to repeat; their text keeps them out of one big window.
    same_id = Window.partitionBy("file_name", "id", F.when(F.col("id").isNull(), F.col("id_text")))
    return groups.withColumn(
        "duplicate", F.col("id").isNotNull() & (F.sum("n").over(same_id) > 1)
    )


def _any_rule() -> F.Column:
    return F.col("required") | F.col("not_integer") | F.col("duplicate") | F.col("wrong_date")


def drop_violations(norm: DataFrame) -> DataFrame:
    """One row per (file_name, raw id text, rule) with the violating row count."""
    groups = drop_rule_groups(norm)
    rules = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return (
        groups.select("file_name", "id_text", F.explode(rules).alias("rule"), "n")
        .groupBy("file_name", "id_text", "rule")
        .agg(F.sum("n").cast("bigint").alias("n_rows"))
    )


def drop_batch_status(norm: DataFrame) -> DataFrame:
    """Per file: drop date, rows, distinct integer ids, violating rows, verdict."""
    groups = drop_rule_groups(norm)
    status = groups.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum(F.when(_any_rule(), F.col("n")).otherwise(0)).cast("bigint").alias("violating_rows"),
    )
    return status.select(
        "file_name",
        file_date(F.col("file_name")).alias("drop_date"),
        "n_rows",
        "n_ids",
        "violating_rows",
        (F.col("violating_rows") == 0).alias("accepted"),
    )


def accepted_rows(norm: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Typed rows of accepted files only: ``id``, attributes and ``drop_date``.

    The verdicts hold one row per file and files are daily, so their number is
    bounded by the days of history; they are broadcast to filter the rows.
    """
    if status is None:
        status = drop_batch_status(norm)
    accepted = status.where("accepted").select("file_name")
    return norm.join(F.broadcast(accepted), on="file_name", how="left_semi").select(
        "id", "address", "city", "zip", "drop_date"
    )


def first_reason(norm_with_arrival: DataFrame, keys: list[str]) -> DataFrame:
    """The first failed rule per arrival, in rule order, for arrivals that fail.

    ``norm_with_arrival`` holds normalised rows with the ``keys`` columns naming
    the arrival; the duplicate rule is evaluated within each arrival.
    """
    flags = norm_with_arrival.select(
        *keys,
        "id",
        F.col("id_value").isNull().alias("required"),
        (F.col("id_value").isNotNull() & F.col("id").isNull()).alias("not_integer"),
        (
            F.col("created_text").isNull()
            | F.col("date_text").isNull()
            | (F.col("created_text") != F.col("date_text"))
        ).alias("wrong_date"),
    )
    per_id = flags.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("required").cast("int")).alias("required"),
        F.max(F.col("not_integer").cast("int")).alias("not_integer"),
        F.max(F.col("wrong_date").cast("int")).alias("wrong_date"),
    )
    per_arrival = per_id.groupBy(*keys).agg(
        F.max("required").alias("required"),
        F.max("not_integer").alias("not_integer"),
        F.max(F.when(F.col("id").isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("duplicate"),
        F.max("wrong_date").alias("wrong_date"),
    )
    reason = F.when(F.col("required") == 1, "required")
    for rule in RULES[1:]:
        reason = reason.when(F.col(rule) == 1, rule)
    return per_arrival.select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())


# -- the same rules on any table ---------------------------------------------------


def required_violations(df: DataFrame, columns) -> DataFrame:
    """Rows where any of ``columns`` is NULL, tagged with the first such column."""
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.withColumn("missing", first_null).where(F.col("missing").isNotNull())


def unique_key_violations(df: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Key values held by more than one row within each ``by`` group, with the count.

    Counts are combined per task before the shuffle, so a hot key costs one row
    per task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def batch_date_violations(df: DataFrame, column: str, date_text) -> DataFrame:
    """Rows whose ``column`` text is not exactly ``date_text`` (NULL fails).

    ``date_text`` is a ``yyyy-MM-dd`` string or a column holding one.
    """
    expected = date_text if isinstance(date_text, F.Column) else F.lit(date_text)
    return df.where(~F.col(column).eqNullSafe(expected))
