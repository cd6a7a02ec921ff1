"""Comparing consecutive weekly snapshots of the listings.

Snapshots are compared through a small table of export dates, each with the
next one (one row per export, so it is broadcast). A row of export P is moved
to the date that follows P and joined with the rows of that date on (date, id):
one equi-join per comparison, no pairing of exports with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions import city_key

# The attributes whose change makes a listing 'changed' between exports.
TRACKED = ("name", "host_id", "neighbourhood", "room_type", "minimum_nights", "city", "column_19")


def export_calendar(listings: DataFrame) -> DataFrame:
    """Distinct export dates with their index and the next export date.

    The window has no partition key on purpose: it runs over the distinct dates,
    one row per export.
    """
    w = Window.orderBy("export_date")
    return (
        listings.select("export_date").distinct()
        .select("export_date", F.row_number().over(w).alias("export_no"), F.lead("export_date").over(w).alias("next_date"))
    )


def shift_to_next(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of each export re-dated to the next export (the last export's rows drop out)."""
    nxt = F.broadcast(calendar.select("export_date", "next_date"))
    return df.join(nxt, "export_date").where(F.col("next_date").isNotNull()).withColumn(
        "export_date", F.col("next_date")
    ).drop("next_date")


def snapshot_changes(listings: DataFrame) -> DataFrame:
    """Per (export, id) except the first export: 'added', 'removed' or 'changed'.

    A listing is changed when the set of its distinct tracked tuples differs.
    """
    calendar = export_calendar(listings)
    sets = listings.groupBy("export_date", "id").agg(
        F.array_sort(F.collect_set(F.struct(*TRACKED))).alias("_now")
    )
    prev = shift_to_next(sets.withColumnRenamed("_now", "_before"), calendar)
    first = calendar.where("export_no = 1").select("export_date")
    current = sets.join(F.broadcast(first), "export_date", "left_anti")
    joined = current.join(prev, ["export_date", "id"], "full")
    change = (
        F.when(F.col("_before").isNull(), "added")
        .when(F.col("_now").isNull(), "removed")
        .when(~F.col("_now").eqNullSafe(F.col("_before")), "changed")
    )
    return joined.select("export_date", "id", change.alias("change")).where(F.col("change").isNotNull())


def latest_state(listings: DataFrame, last_export) -> DataFrame:
    """Per id: first and last export, number of exports, still present in ``last_export``."""
    return listings.groupBy("id").agg(
        F.min("export_date").alias("first_seen"),
        F.max("export_date").alias("last_seen"),
        F.count_distinct("export_date").alias("n_exports"),
    ).withColumn("active", F.col("last_seen") == F.lit(last_export))


def churn_by_city(rows: DataFrame) -> DataFrame:
    """New and delisted ids per export and city key, against the previous export."""
    calendar = export_calendar(rows)
    keyed = rows.select("export_date", city_key(F.col("city")).alias("city"), "id").distinct()
    ids = keyed.select("export_date", "id").distinct()
    ids_before = shift_to_next(ids, calendar)
    first = calendar.where("export_no = 1").select("export_date")
    added = keyed.join(F.broadcast(first), "export_date", "left_anti").join(ids_before, ["export_date", "id"], "left_anti")
    removed = shift_to_next(keyed, calendar).join(ids, ["export_date", "id"], "left_anti")
    both = added.withColumn("_added", F.lit(1)).unionByName(removed.withColumn("_added", F.lit(0)))
    return both.groupBy("export_date", "city").agg(
        F.count_if(F.col("_added") == 1).alias("n_added"),
        F.count_if(F.col("_added") == 0).alias("n_removed"),
    )


def cohort_retention(listings: DataFrame) -> DataFrame:
    """Per (first-seen export, later export): ids of the cohort still present.

    The (cohort, export) grid comes from the distinct dates only, so pairs with
    no survivors appear with 0.
    """
    presence = listings.select("id", "export_date").distinct()
    cohorts = presence.groupBy("id").agg(F.min("export_date").alias("cohort_date"))
    counts = presence.join(cohorts, "id").groupBy("cohort_date", "export_date").agg(
        F.count(F.lit(1)).alias("n_present")
    )
    dates = listings.select("export_date").distinct()
    starts = cohorts.select("cohort_date").distinct()
    grid = starts.join(F.broadcast(dates), F.col("export_date") >= F.col("cohort_date"))
    return grid.join(counts, ["cohort_date", "export_date"], "left").select(
        "cohort_date", "export_date", F.coalesce("n_present", F.lit(0)).alias("n_present")
    )


def scd2_history(listings: DataFrame) -> DataFrame:
    """Validity intervals of each listing's tracked attributes across exports.

    Within an export a listing's repeated rows are reduced to their smallest
    tracked tuple. A version starts when the tuple changes or when the listing
    comes back after missing an export; it ends at the first export where it no
    longer holds (``valid_to``, exclusive), NULL while it is current.
    """
    calendar = export_calendar(listings)
    per_export = listings.groupBy("export_date", "id").agg(F.min(F.struct(*TRACKED)).alias("_t"))
    numbered = per_export.join(F.broadcast(calendar.select("export_date", "export_no")), "export_date")
    w = Window.partitionBy("id").orderBy("export_no")
    starts = numbered.withColumn(
        "_new",
        (
            F.lag("export_no").over(w).isNull()
            | (F.lag("export_no").over(w) != F.col("export_no") - 1)
            | ~F.lag("_t").over(w).eqNullSafe(F.col("_t"))
        ).cast("int"),
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = starts.groupBy("id", "_version").agg(
        F.min("export_date").alias("valid_from"),
        F.max("export_no").alias("_last_no"),
        F.count(F.lit(1)).alias("n_exports"),
        F.first("_t").alias("_t"),
    )
    ends = F.broadcast(calendar.select(F.col("export_no").alias("_last_no"), F.col("next_date").alias("valid_to")))
    return versions.join(ends, "_last_no").select(
        "id",
        F.col("_version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        "n_exports",
        *[F.col("_t")[c].alias(c) for c in TRACKED],
        F.col("valid_to").isNull().alias("is_current"),
    )


def host_churn_by_city(rows: DataFrame) -> DataFrame:
    """Hosts entering and leaving each city key between consecutive exports.

    A host enters a city at export E when it has listings there in E and none in
    the export before; it leaves when the reverse holds (reported at E). Rows
    without a city are left out; the first export has no previous one.
    """
    calendar = export_calendar(rows)
    pairs = rows.where(F.col("city").isNotNull()).select(
        "export_date", city_key(F.col("city")).alias("city"), "host_id"
    ).distinct()
    before = shift_to_next(pairs, calendar)
    first = calendar.where("export_no = 1").select("export_date")
    entering = pairs.join(F.broadcast(first), "export_date", "left_anti").join(before, ["export_date", "city", "host_id"], "left_anti")
    leaving = before.join(pairs, ["export_date", "city", "host_id"], "left_anti")
    both = entering.withColumn("_in", F.lit(1)).unionByName(leaving.withColumn("_in", F.lit(0)))
    return both.groupBy("export_date", "city").agg(
        F.count_if(F.col("_in") == 1).alias("n_hosts_entering"),
        F.count_if(F.col("_in") == 0).alias("n_hosts_leaving"),
    )
