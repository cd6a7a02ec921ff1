"""Distinct counts per city key and the city mart that joins two of them.

The mart aggregates each side before joining, so the join sees one row per key
and side instead of one row per listing; Catalyst does not reorder that for us.
Spark plans each exact distinct count as two hash aggregations: the first
shuffles on (key, id), which spreads a hot city (or the NULL city) over many
tasks, and the second counts per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.functions import city_key

FRANCE = "France"

# Sketches of 2**13 registers have a standard error of 0.9%: five of them stay
# inside a 5% error band. Small groups are kept as lists and counted exactly.
SKETCH_LOG_REGISTERS = 13


def france(listings: DataFrame, country: str = FRANCE) -> DataFrame:
    """Listing rows of one country, compared as exact text."""
    return listings.where(F.col("column_19") == F.lit(country))


def distinct_per_city(
    df: DataFrame, out: str, id_col: str = "id", by: tuple[str, ...] = (), city_col: str = "city"
) -> DataFrame:
    """Exact distinct ``id_col`` per upper-cased city (NULL is a group) and ``by``."""
    return df.groupBy(*by, city_key(F.col(city_col)).alias("city")).agg(
        F.count_distinct(id_col).alias(out)
    )


def approx_distinct_per_city(
    df: DataFrame, out: str, id_col: str = "id", by: tuple[str, ...] = ()
) -> DataFrame:
    """Like ``distinct_per_city`` with an estimate as a double.

    One shuffle of sketches per group, which start small and grow to a fixed
    size, instead of a shuffle on ids.
    """
    return df.groupBy(*by, city_key(F.col("city")).alias("city")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(id_col, F.lit(SKETCH_LOG_REGISTERS))).cast("double").alias(out)
    )


def full_join_counts(left: DataFrame, right: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Full outer equi-join on ``by`` and ``city``.

    Equal non-NULL cities meet; a NULL city never matches, so each side keeps its
    own NULL-city row. A city missing on one side gets a NULL count there. The
    output ``city`` is whichever side's key is present.
    """
    return left.join(right, on=[*by, "city"], how="full")


def city_mart(listings: DataFrame, companies: DataFrame, approx: bool = False) -> DataFrame:
    """The city mart: distinct listings and distinct companies per city key.

    ``listings`` must already be restricted to the rows of one export and country.
    """
    if approx:
        left = approx_distinct_per_city(listings, "nb_listings_approx")
        right = approx_distinct_per_city(companies, "nb_customers_approx")
        cols = ["city", "nb_listings_approx", "nb_customers_approx"]
    else:
        left = distinct_per_city(listings, "nb_listings")
        right = distinct_per_city(companies, "nb_customers")
        cols = ["city", "nb_listings", "nb_customers"]
    return full_join_counts(left, right).select(*cols)


def of_export(listings: DataFrame, export_date) -> DataFrame:
    """Rows of one export; a literal date so the filter reaches the Parquet scan."""
    return listings.where(F.col("export_date") == F.lit(export_date))


def latest_export_date(listings: DataFrame):
    """The newest export date (one small aggregate action)."""
    row = listings.select(F.max("export_date")).first()
    return row[0]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double."""
    return num.cast("double") / den.cast("double")


def move_counts(counts: DataFrame, moves: DataFrame) -> DataFrame:
    """Customers per city after ``moves`` (``city`` and how many came or went); a city left by all has no row."""
    both = counts.unionByName(moves).groupBy("city").agg(F.sum("nb_customers").alias("nb_customers"))
    return both.where(F.col("nb_customers") != 0)
