"""Analytics over past partitions of the city mart (``snapshot_date``, ``city``,
``nb_listings``, ``nb_customers``), and the rebuild of mart history.

Windows here are partitioned by city and ordered by date, so a task holds one
city's days at a time, never a whole day's or the whole table's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions import city_key, week_start


def day_over_day(mart: DataFrame) -> DataFrame:
    """Change of each city's counts since its previous snapshot."""
    rows = mart.where(F.col("city").isNotNull())
    w = Window.partitionBy("city").orderBy("snapshot_date")
    prev = F.lag("snapshot_date").over(w)
    return rows.select(
        "snapshot_date",
        "city",
        prev.alias("prev_date"),
        F.datediff("snapshot_date", prev).alias("days_since"),
        (F.col("nb_listings") - F.lag("nb_listings").over(w)).alias("delta_listings"),
        (F.col("nb_customers") - F.lag("nb_customers").over(w)).alias("delta_customers"),
    )


def gaps(mart: DataFrame) -> DataFrame:
    """Calendar days between the first and last snapshot with no row."""
    bounds = mart.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date"))
    present = mart.select(F.col("snapshot_date").alias("missing_date")).distinct()
    return days.join(present, "missing_date", "left_anti")


def anomalies(mart: DataFrame, days: int = 28, min_points: int = 7, threshold: float = 3.0) -> DataFrame:
    """City-days whose listing count is more than ``threshold`` sample standard
    deviations from the city's values over the ``days`` days before."""
    rows = mart.where(F.col("city").isNotNull() & F.col("nb_listings").isNotNull())
    day_no = F.unix_date("snapshot_date")
    w = Window.partitionBy("city").orderBy(day_no).rangeBetween(-days, -1)
    stats = rows.select(
        "snapshot_date", "city", "nb_listings",
        F.count("nb_listings").over(w).alias("_n"),
        F.avg("nb_listings").over(w).alias("trailing_mean"),
        F.stddev_samp("nb_listings").over(w).alias("trailing_stddev"),
    )
    z = (F.col("nb_listings") - F.col("trailing_mean")) / F.col("trailing_stddev")
    return (
        stats.where((F.col("_n") >= min_points) & (F.col("trailing_stddev") > 0))
        .withColumn("z", z)
        .where(F.abs("z") > threshold)
        .drop("_n")
    )


def integrity(mart: DataFrame) -> DataFrame:
    """Per snapshot date: the mart's invariants and whether they all hold.

    Rows are first grouped per (date, city), so the per-date totals are sums over
    one row per city.
    """
    per_city = mart.groupBy("snapshot_date", "city").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("nb_listings").isNull() & F.col("nb_customers").isNull()).alias("_empty"),
        F.count_if((F.col("nb_listings") <= 0) | (F.col("nb_customers") <= 0)).alias("_nonpos"),
    )
    unnormalized = F.col("city").isNotNull() & (
        (F.col("city") != F.upper("city")) | (F.col("city") != F.trim("city"))
    )
    per_day = per_city.groupBy("snapshot_date").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("city").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_city_rows"),
        F.count_if(F.col("city").isNotNull() & (F.col("_n") > 1)).alias("duplicate_cities"),
        F.sum("_empty").cast("bigint").alias("empty_rows"),
        F.sum("_nonpos").cast("bigint").alias("non_positive"),
        F.sum(F.when(unnormalized, F.col("_n")).otherwise(0)).cast("bigint").alias("unnormalized"),
    )
    ok = (
        (F.col("null_city_rows") <= 2)
        & (F.col("duplicate_cities") == 0)
        & (F.col("empty_rows") == 0)
        & (F.col("non_positive") == 0)
        & (F.col("unnormalized") == 0)
    )
    return per_day.withColumn("ok", ok)


def weekly_rollup(mart: DataFrame) -> DataFrame:
    """Weekly means per city, plus one national line per week (city NULL)."""
    week = week_start(F.col("snapshot_date")).alias("week_start")
    cities = mart.where(F.col("city").isNotNull()).groupBy(week, "city").agg(
        F.count_distinct("snapshot_date").alias("n_days"),
        F.avg("nb_listings").alias("avg_listings"),
        F.avg("nb_customers").alias("avg_customers"),
    ).withColumn("is_total", F.lit(False))
    daily = mart.groupBy("snapshot_date").agg(
        F.sum(F.coalesce("nb_listings", F.lit(0))).alias("_l"),
        F.sum(F.coalesce("nb_customers", F.lit(0))).alias("_c"),
    )
    national = daily.groupBy(week).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("_l").alias("avg_listings"),
        F.avg("_c").alias("avg_customers"),
    ).select("week_start", F.lit(None).cast("string").alias("city"), "n_days", "avg_listings", "avg_customers",
             F.lit(True).alias("is_total"))
    return cities.unionByName(national).select(
        "week_start", "city", "is_total", "n_days", "avg_listings", "avg_customers"
    )


def linear_forecast(mart: DataFrame, horizon_days: int = 7, half_life_days: int = 28) -> DataFrame:
    """Least-squares trend of each city's listing count, extended ``horizon_days``
    past the last snapshot.

    The whole history counts, with weights that halve every ``half_life_days``
    days, so a city that has been silent for months still has a forecast. The fit
    is closed-form from five sums per city, so it is one aggregation; a city with a
    single point, or no spread in dates, keeps its last value.
    """
    rows = mart.where(F.col("city").isNotNull() & F.col("nb_listings").isNotNull())
    dated = rows.withColumn("_last", mart.agg(F.max("snapshot_date")).scalar())
    # Ages count from the city's own last snapshot, so that old weights don't vanish.
    newest = F.max("snapshot_date").over(Window.partitionBy("city"))
    aged = dated.withColumn("_newest", newest).withColumn("_w", F.pow(F.lit(0.5), F.datediff("_newest", "snapshot_date") / half_life_days))
    x, y, w = F.datediff("snapshot_date", "_newest").cast("double"), F.col("nb_listings").cast("double"), F.col("_w")
    sums = aged.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(w).alias("_s"), F.sum(w * x).alias("_sx"), F.sum(w * y).alias("_sy"),
        F.sum(w * x * x).alias("_sxx"), F.sum(w * x * y).alias("_sxy"),
        F.max_by("nb_listings", "snapshot_date").alias("last_value"),
        F.first("_last").alias("last_snapshot"),
        F.first("_newest").alias("_newest"),
    )
    n, denom = F.col("_s"), F.col("_s") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    spread = denom > 1e-9
    slope = F.when(spread, (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom).otherwise(F.lit(0.0))
    intercept = F.when(spread, (F.col("_sy") - slope * F.col("_sx")) / n).otherwise(F.col("last_value").cast("double"))
    ahead = F.datediff("last_snapshot", "_newest") + horizon_days
    forecast = F.greatest(F.lit(0.0), intercept + slope * ahead)
    return sums.select(
        "city",
        "last_snapshot",
        F.date_add("last_snapshot", horizon_days).alias("forecast_date"),
        "n_points",
        "last_value",
        slope.alias("slope_per_day"),
        forecast.alias("forecast_nb_listings"),
    )


def _calendar(dates: DataFrame) -> DataFrame:
    """Each snapshot date with its number and the date before it (one row per date)."""
    w = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.row_number().over(w).alias("_no"),
        F.lag("snapshot_date").over(w).alias("_prev"),
    )


def customers_per_city_over_time(companies: DataFrame, accepted: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct companies per (snapshot date, city key), as the table stood on each date.

    Each company version (the table row, valid from the start; each accepted
    drop, valid from its date until the id's next drop) adds +1 to its city on
    the day it starts and -1 on the day it ends. The changes are summed per
    (city, day), each day is placed on the first snapshot date on or after it,
    and the sums are accumulated per city. A city's level then holds from one
    snapshot number up to the next change, and is spread over those numbers
    with ``sequence``: the work grows with versions, cities and output rows,
    never with ids times dates.
    """
    versions = companies.select("id", F.lit(None).cast("date").alias("_from"), city_key(F.col("city")).alias("city")).unionByName(
        accepted.select("id", F.col("drop_date").alias("_from"), city_key(F.col("city")).alias("city"))
    )
    w = Window.partitionBy("id").orderBy(F.asc_nulls_first("_from"))
    spans = versions.withColumn("_to", F.lead("_from").over(w))
    changes = spans.select("city", F.col("_from").alias("_day"), F.lit(1).alias("_d")).unionByName(
        spans.where(F.col("_to").isNotNull()).select("city", F.col("_to").alias("_day"), F.lit(-1).alias("_d"))
    ).groupBy("city", "_day").agg(F.sum("_d").alias("_d"))
    calendar = F.broadcast(_calendar(dates))
    # One row per distinct change day (bounded by the days of history), mapped to
    # the number of the first snapshot on or after it; the start of time maps to 1.
    days = changes.select("_day").distinct()
    buckets = days.join(
        calendar,
        (F.col("_day").isNull() & F.col("_prev").isNull())
        | ((F.col("_prev").isNull() | (F.col("_day") > F.col("_prev"))) & (F.col("_day") <= F.col("snapshot_date"))),
    ).select("_day", "_no")
    placed = changes.join(F.broadcast(buckets), changes["_day"].eqNullSafe(buckets["_day"])).groupBy("city", "_no").agg(
        F.sum("_d").alias("_d")
    )
    per_city = Window.partitionBy("city").orderBy("_no")
    levels = placed.select(
        "city",
        "_no",
        F.sum("_d").over(per_city.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("nb_customers"),
        F.lead("_no").over(per_city).alias("_next_no"),
    ).where(F.col("nb_customers") > 0)
    last_no = dates.agg(F.count(F.lit(1))).scalar()
    spread = levels.select(
        "city",
        "nb_customers",
        F.explode(F.sequence("_no", F.coalesce(F.col("_next_no") - 1, last_no))).alias("_no"),
    )
    return spread.join(calendar, "_no").select("snapshot_date", "city", F.col("nb_customers").cast("bigint"))
