"""Upserting drops into the companies table.

``upsert`` is one day's merge by id (update or insert, never delete). The side
of each column is picked by row presence, not by ``coalesce``: a drop that
clears a city must clear it.

``fold_drops`` applies any number of accepted drops at once. For each id it
keeps the attributes of its newest drop, the original ``created_at`` (or its
first drop's date) and the date of its newest later drop as ``updated_at``. That
equals applying the drops one by one in date order, and reading a drop twice or
out of order gives the same table.

``fold_step`` applies accepted drops to a table that remembers which drop each row is from, so
that drops can come one after the other, late or twice, and give what ``fold_drops`` gives.

All merges are one full join of the table with the changes on ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.schemas import COMPANY_ATTRIBUTES, COMPANY_COLUMNS

def _merge(target: DataFrame, changes: DataFrame, columns, key: str = "id") -> DataFrame:
    """Join ``target`` with ``changes`` (unique ``key``) and project ``columns``.

    ``columns`` are expressions over the target's columns, the changes' columns
    and the presence flags ``_in_target`` / ``_in_changes``.
    """
    t = target.withColumn("_in_target", F.lit(True))
    c = changes.withColumn("_in_changes", F.lit(True))
    flags = {name: F.coalesce(name, F.lit(False)) for name in ("_in_target", "_in_changes")}
    return t.join(c, on=key, how="full").withColumns(flags).select(*columns)


def upsert(target: DataFrame, staged: DataFrame, drop_date) -> DataFrame:
    """One day's merge of a checked drop into the companies table.

    ``staged`` holds ``id, address, city, zip`` with unique ids. In both: the
    attributes come from the drop, even NULL or unchanged ones, ``created_at``
    stays and ``updated_at`` becomes the drop's date. Drop only: inserted with
    ``created_at`` = the drop's date. Table only: kept.
    """
    changes = staged.select(
        "id", *[F.col(a).alias(f"_new_{a}") for a in COMPANY_ATTRIBUTES]
    )
    day = F.lit(drop_date).cast("date")
    in_t, in_c = F.col("_in_target"), F.col("_in_changes")
    columns = [
        "id",
        *[F.when(in_c, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in COMPANY_ATTRIBUTES],
        F.when(in_t, F.col("created_at")).otherwise(day).alias("created_at"),
        F.when(in_t & in_c, day).otherwise(F.col("updated_at")).alias("updated_at"),
    ]
    return _merge(target.select(*COMPANY_COLUMNS), changes, columns)


def latest_per_id(accepted: DataFrame) -> DataFrame:
    """Per id over accepted drop rows: newest attributes, first and last drop date.

    Repeats of a whole drop collapse: the newest attributes are taken by date,
    and an id appears at most once per accepted drop.
    """
    return accepted.groupBy("id").agg(
        F.max_by(F.struct(*COMPANY_ATTRIBUTES), "drop_date").alias("_latest"),
        F.min("drop_date").alias("_first_drop"),
        F.max("drop_date").alias("_last_drop"),
    )


def fold_drops(companies: DataFrame, accepted: DataFrame) -> DataFrame:
    """The companies table after applying accepted drops in date order.

    ``accepted`` holds ``id, address, city, zip, drop_date`` of accepted files.
    """
    changes = latest_per_id(accepted)
    in_t, in_c = F.col("_in_target"), F.col("_in_changes")
    first, last = F.col("_first_drop"), F.col("_last_drop")
    columns = [
        "id",
        *[F.when(in_c, F.col("_latest")[a]).otherwise(F.col(a)).alias(a) for a in COMPANY_ATTRIBUTES],
        F.when(in_t, F.col("created_at")).otherwise(first).alias("created_at"),
        F.when(in_t & in_c, last)
        .when(in_t, F.col("updated_at"))
        .when(last > first, last)
        .alias("updated_at"),
    ]
    return _merge(companies.select(*COMPANY_COLUMNS), changes, columns)


def fold_start(companies: DataFrame) -> DataFrame:
    """The companies table before the first drop, as ``fold_step`` continues it."""
    none = {"drop_date": F.lit(None).cast("date"), "landed_at": F.lit(None).cast("timestamp_ntz")}
    return companies.select(*COMPANY_COLUMNS).withColumns(none | {"from_start": F.lit(True)})


def fold_step(present: DataFrame, accepted: DataFrame) -> DataFrame:
    """``present`` (from ``fold_start`` or an earlier step) with accepted drops applied.

    ``accepted`` holds ``id, address, city, zip, drop_date, landed_at``. A row keeps the attributes of its
    newest drop, and of the newest arrival if that drop landed more than once.
    """
    newest = F.max_by(F.struct(*COMPANY_ATTRIBUTES, "drop_date", "landed_at"), F.struct("drop_date", "landed_at"))
    changes = accepted.groupBy("id").agg(newest.alias("_new"), F.min("drop_date").alias("_first"))
    in_t, in_c = F.col("_in_target"), F.col("_in_changes")
    new, last = F.col("_new"), F.greatest("drop_date", "_new.drop_date")
    later = F.col("drop_date").isNull() | (F.struct(new["drop_date"], new["landed_at"]) >= F.struct("drop_date", "landed_at"))
    of_start = in_t & F.col("from_start")
    created = F.when(of_start, F.col("created_at")).otherwise(F.least("created_at", "_first"))
    columns = [
        "id",
        *[F.when(in_c & later, new[a]).otherwise(F.col(a)).alias(a) for a in COMPANY_ATTRIBUTES],
        created.alias("created_at"),
        F.when(~in_c, F.col("updated_at")).when(of_start | (last > created), last).alias("updated_at"),
        *[F.when(in_c & later, new[a]).otherwise(F.col(a)).alias(a) for a in ("drop_date", "landed_at")],
        of_start.alias("from_start"),
    ]
    return _merge(present, changes, columns)


def inserting_drop(companies: DataFrame, accepted: DataFrame) -> DataFrame:
    """Ids new to the table with the date of the accepted drop that inserts them.

    Returns ``id, drop_date``: the first accepted drop of ids absent from
    ``companies``.
    """
    first = accepted.groupBy("id").agg(F.min("drop_date").alias("drop_date"))
    return first.join(companies.select("id"), on="id", how="left_anti")


def company_versions(companies: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every accepted version of each company with its validity interval.

    The table row is valid from ``updated_at`` (else ``created_at``); each
    accepted drop holding the id adds a version from the drop's date, and wins
    over the table row on the same date. Versions of one id are few (one per
    drop), so the window per id stays small.
    """
    base = companies.select(
        "id",
        F.coalesce("updated_at", "created_at").alias("valid_from"),
        *COMPANY_ATTRIBUTES,
        F.lit(1).alias("_rank"),
    )
    drops = accepted.select("id", F.col("drop_date").alias("valid_from"), *COMPANY_ATTRIBUTES, F.lit(0).alias("_rank"))
    versions = (
        base.unionByName(drops)
        .groupBy("id", "valid_from")
        .agg(F.min_by(F.struct(*COMPANY_ATTRIBUTES), "_rank").alias("_v"))
    )
    w = Window.partitionBy("id").orderBy("valid_from")
    return versions.select(
        "id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *[F.col("_v")[a].alias(a) for a in COMPANY_ATTRIBUTES],
    )
