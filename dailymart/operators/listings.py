"""Analytics over the listings snapshots (one row per listing per export).

Every function takes the listings DataFrame and returns an aggregate. Distinct
counts that need extra conditions are done in two levels: first one row per
(group, id) with the conditions folded into flags, then plain counts. That is
one shuffle of deduplicated rows instead of Spark's expand-per-distinct plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions import city_key
from dailymart.schemas import LISTING_COLUMNS



def key():
    """The city key column, named ``city``."""
    return city_key(F.col("city")).alias("city")


# Mainland France and Corsica, as a lon/lat box (degrees, bounds inclusive).
MAINLAND_LON = (-5.5, 9.7)
MAINLAND_LAT = (41.2, 51.2)


def room_type_mix(rows: DataFrame) -> DataFrame:
    """Distinct listings per (export, city key, room type) and their share of
    the (export, city key) total."""
    per_type = rows.groupBy("export_date", key(), "room_type").agg(F.count_distinct("id").alias("nb_listings"))
    per_city = rows.groupBy("export_date", key()).agg(F.count_distinct("id").alias("_total"))
    joined = per_type.join(
        per_city,
        (per_type["export_date"] == per_city["export_date"]) & per_type["city"].eqNullSafe(per_city["city"]),
    )
    return joined.select(
        per_type["export_date"], per_type["city"], "room_type", "nb_listings",
        (F.col("nb_listings") / F.col("_total")).alias("share"),
    )


def review_activity(rows: DataFrame) -> DataFrame:
    """Per (export, city key): listings, those reviewed in the past 365 days and
    those never reviewed."""
    recent = F.col("last_review").between(F.date_sub("export_date", 365), F.col("export_date"))
    per_id = rows.groupBy("export_date", key(), "id").agg(
        F.bool_or(F.coalesce(recent, F.lit(False))).alias("_recent"),
        F.bool_or(F.coalesce(F.col("number_of_reviews") == 0, F.lit(False))).alias("_never"),
    )
    return per_id.groupBy("export_date", "city").agg(
        F.count(F.lit(1)).alias("nb_listings"),
        F.count_if("_recent").alias("nb_reviewed_12m"),
        F.count_if("_never").alias("nb_never_reviewed"),
    )


def nearest_rank_percentiles(rows: DataFrame, value: str, by: str = "city") -> DataFrame:
    """Exact nearest-rank median and 90th percentile of ``value`` per ``by``.

    Rows are first counted per (group, value), so the ordered window runs over
    distinct values rather than rows; the percentile is the smallest value whose
    running count reaches ceil(q * n), computed in integers.
    """
    counts = rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"), F.sum(value).alias("_s"))
    ordered = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(by)
    ranked = counts.select(
        by, value, "_s",
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(whole).alias("n"),
    )
    rank50 = F.floor((F.col("n") + 1) / 2)
    rank90 = F.floor((F.col("n") * 9 + 9) / 10)
    return ranked.groupBy(by).agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("_cum") >= rank50, F.col(value))).alias("p50"),
        F.min(F.when(F.col("_cum") >= rank90, F.col(value))).alias("p90"),
        (F.sum("_s") / F.first("n")).alias("mean"),
    )


def approx_percentiles(rows: DataFrame, value: str, by: str = "city", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ``value`` per ``by`` from
    mergeable quantile sketches (relative rank error 1 / accuracy)."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        by, "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def heavy_hosts(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``min_share`` of the rows of an export.

    Row counts per (export, host) are combined on each task before the shuffle,
    so memory per task is bounded by the hosts it sees, whatever the skew; the
    per-export totals are one row per export.
    """
    per_host = listings.groupBy("export_date", "host_id").agg(F.count(F.lit(1)).alias("_rows"))
    totals = listings.groupBy("export_date").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_host.join(F.broadcast(totals), "export_date")
    return joined.where(F.col("_rows") >= F.col("_n") * min_share).select(
        "export_date", "host_id",
        F.col("_rows").cast("double").alias("est_rows"),
        (F.col("_rows") / F.col("_n")).alias("share"),
    )


def duplicate_ids(listings: DataFrame) -> DataFrame:
    """(export, id) pairs held by more than one row, with spelling and identity facts.

    Duplicated keys are found on ids alone, then only their rows are compared.
    All rows are equal exactly when the smallest and largest whole row agree.
    """
    dups = listings.groupBy("export_date", "id").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    rows = listings.join(dups, ["export_date", "id"], "left_semi")
    whole = F.struct(*LISTING_COLUMNS)
    agg = rows.groupBy("export_date", "id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("city").alias("n_city_spellings"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    return agg.select("export_date", "id", "n_rows", "n_city_spellings", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def attribute_profile(listings: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every listing column per export.

    Columns are unpivoted into (column name, value text) so a single grouping
    serves all sixteen; values keep exact text, numbers their shortest exact
    form, and the coordinates struct its JSON with NULL fields omitted.
    """
    columns = [c for c in LISTING_COLUMNS]
    pairs = []
    for c in columns:
        if c == "coordinates":
            text = F.when(F.col(c).isNotNull(), F.to_json(F.col(c)))
        else:
            text = F.col(c).cast("string")
        pairs.append(F.struct(F.lit(c).alias("column_name"), text.alias("value")))
    long = listings.select("export_date", F.explode(F.array(*pairs)).alias("_p")).select(
        "export_date", "_p.column_name", "_p.value"
    )
    return long.groupBy("export_date", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"),
    )


def host_portfolios(listings: DataFrame) -> DataFrame:
    """Per (export, host): listings, city keys, room types and largest reported size.

    Rows are dealt out by host first, so that a task holds its share of the hosts and not all of a large
    file. Cities and room types are few for each host and counted as sets; with three distinct counts
    each row would be in memory and in the shuffle three times.
    """
    parts = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = listings.select("export_date", "host_id", "id", city_key(F.col("city")).alias("_city"), "room_type", "calculated_host_listings_count")
    return rows.repartition(parts, "export_date", "host_id").groupBy("export_date", "host_id").agg(
        F.count_distinct("id").alias("n_listings"),
        F.size(F.collect_set("_city")).cast("bigint").alias("n_cities"),
        F.size(F.collect_set("room_type")).cast("bigint").alias("n_room_types"),
        F.max("calculated_host_listings_count").alias("reported_max"),
    )


def host_count_mismatch(listings: DataFrame) -> DataFrame:
    """(export, host) pairs whose reported listing count differs from the listings present."""
    agg = listings.groupBy("export_date", "host_id").agg(
        F.count_distinct("id").alias("actual"),
        F.min("calculated_host_listings_count").alias("reported_min"),
        F.max("calculated_host_listings_count").alias("reported_max"),
    )
    return agg.where(
        F.col("reported_min").isNotNull()
        & ((F.col("reported_min") != F.col("actual")) | (F.col("reported_max") != F.col("actual")))
    )


def host_growth(listings: DataFrame, first, last, k: int = 20) -> DataFrame:
    """The ``k`` hosts whose distinct listings grew most from ``first`` to ``last``.

    The top ``k`` are taken with a distributed ordered limit; ranks are then
    numbered over those ``k`` rows only.
    """
    a = listings.where(F.col("export_date") == F.lit(first)).groupBy("host_id").agg(F.count_distinct("id").alias("n_first"))
    b = listings.where(F.col("export_date") == F.lit(last)).groupBy("host_id").agg(F.count_distinct("id").alias("n_last"))
    both = a.join(b, "host_id", "full").select(
        "host_id",
        F.coalesce("n_first", F.lit(0)).alias("n_first"),
        F.coalesce("n_last", F.lit(0)).alias("n_last"),
    ).withColumn("growth", F.col("n_last") - F.col("n_first"))
    top = both.orderBy(F.desc("growth"), F.asc("host_id")).limit(k)
    w = Window.orderBy(F.desc("growth"), F.asc("host_id"))
    return top.select(F.row_number().over(w).alias("host_rank"), "host_id", "n_first", "n_last", "growth")


def host_multi_city(rows: DataFrame) -> DataFrame:
    """Hosts whose listings span at least two city keys, with the sorted keys."""
    with_city = rows.where(F.col("city").isNotNull())
    agg = with_city.groupBy("host_id").agg(
        F.array_sort(F.collect_set(city_key(F.col("city")))).alias("cities"),
        F.count_distinct("id").alias("n_listings"),
    )
    return agg.select("host_id", F.size("cities").cast("bigint").alias("n_cities"), "cities", "n_listings").where(
        "n_cities >= 2"
    )


def host_concentration(rows: DataFrame) -> DataFrame:
    """Per city key: listings, hosts, the top host's share and the HHI of host counts."""
    with_city = rows.where(F.col("city").isNotNull())
    per_host = (
        with_city.select(key(), "host_id", "id").distinct()
        .groupBy("city", "host_id").agg(F.count(F.lit(1)).alias("_c"))
    )
    per_key = per_host.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_hosts"),
        F.sum("_c").alias("_total"),
        F.max("_c").alias("_top"),
        F.sum(F.col("_c") * F.col("_c")).alias("_sq"),
    )
    listings = with_city.groupBy(key()).agg(F.count_distinct("id").alias("n_listings"))
    return per_key.join(listings, "city").select(
        "city", "n_listings", "n_hosts",
        (F.col("_top") / F.col("_total")).alias("top_host_share"),
        (F.col("_sq") / (F.col("_total") * F.col("_total"))).alias("hhi"),
    )


def neighbourhood_counts(rows: DataFrame) -> DataFrame:
    """Distinct listings per (export, city key, neighbourhood)."""
    return rows.groupBy("export_date", key(), "neighbourhood").agg(F.count_distinct("id").alias("nb_listings"))


def coordinate_outliers(rows: DataFrame) -> DataFrame:
    """Rows with missing coordinates or outside the mainland-and-Corsica box."""
    lon, lat = F.col("coordinates.lon"), F.col("coordinates.lat")
    missing = F.col("coordinates").isNull() | lon.isNull() | lat.isNull()
    outside = ~lon.between(*MAINLAND_LON) | ~lat.between(*MAINLAND_LAT)
    reason = F.when(missing, "missing").when(outside, "outside")
    return rows.select("id", "column_19", lon.alias("lon"), lat.alias("lat"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def grid_density(rows: DataFrame, cell: float = 0.1) -> DataFrame:
    """Distinct listings per export and ``cell``-degree grid square."""
    lon, lat = F.col("coordinates.lon"), F.col("coordinates.lat")
    located = rows.where(lon.isNotNull() & lat.isNotNull())
    return located.groupBy(
        "export_date",
        F.floor(lon / F.lit(cell)).cast("int").alias("cell_lon"),
        F.floor(lat / F.lit(cell)).cast("int").alias("cell_lat"),
    ).agg(F.count_distinct("id").alias("nb_listings"))
