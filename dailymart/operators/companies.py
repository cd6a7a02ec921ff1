"""Data-quality views of the companies table: zip codes, addresses, missing cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailymart.functions import city_key

_FIVE_DIGITS = r"^[0-9]{5}\z"
# White space as Unicode defines it, plus the ASCII separator controls.
_WHITE = r"(?U)[\s\x1c-\x1f]+"


def zip_class(zip_col) -> F.Column:
    """'clean' for five ASCII digits; else 'missing', 'padded', 'marker' or 'other'."""
    stripped = F.regexp_replace(zip_col, r"^ +| +\z", "")
    return (
        F.when(zip_col.rlike(_FIVE_DIGITS), "clean")
        .when(zip_col.isNull() | (zip_col == ""), "missing")
        .when(stripped.rlike(_FIVE_DIGITS), "padded")
        .when(zip_col == "NA", "marker")
        .otherwise("other")
    )


def zip_quality(companies: DataFrame) -> DataFrame:
    """Companies whose zip is not exactly five ASCII digits, with its class."""
    classed = companies.select("id", "zip", zip_class(F.col("zip")).alias("zip_class"))
    return classed.where(F.col("zip_class") != "clean")


def zip_departments(companies: DataFrame) -> DataFrame:
    """Companies per department (first two digits of a clean, space-trimmed zip)."""
    stripped = F.regexp_replace(F.col("zip"), r"^ +| +\z", "")
    clean = companies.where(stripped.rlike(_FIVE_DIGITS))
    return clean.groupBy(F.substring(stripped, 1, 2).alias("department")).agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count_if(F.col("city").isNull()).alias("n_without_city"),
    )


def address_key(address) -> F.Column:
    """Lower-cased address with every run of white space made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(address), _WHITE, " "))


def address_duplicates(companies: DataFrame) -> DataFrame:
    """(address key, zip key) pairs shared by two or more company ids, with the ids.

    ``collect_list`` combines partial lists on each task before the shuffle; the
    ids of one group end up in one output row, as the report asks.
    """
    keyed = companies.where(F.col("address").isNotNull()).select(
        address_key(F.col("address")).alias("address_key"),
        F.coalesce(F.regexp_replace(F.col("zip"), r"^ +| +\z", ""), F.lit("")).alias("zip_key"),
        "id",
    )
    groups = keyed.groupBy("address_key", "zip_key").agg(
        F.count(F.lit(1)).alias("n_companies"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return groups.where(F.col("n_companies") >= 2)


def city_from_zip(companies: DataFrame) -> DataFrame:
    """A suggested city key for companies without a city, from donors with the same zip.

    Donors are counted per (zip, city key) first, so the choice per zip is a
    window over distinct keys, not over companies.
    """
    donors = companies.where(F.col("city").isNotNull() & F.col("zip").isNotNull())
    votes = donors.groupBy("zip", city_key(F.col("city")).alias("filled_city")).agg(F.count(F.lit(1)).alias("donors"))
    w = Window.partitionBy("zip").orderBy(F.desc("donors"), F.asc("filled_city"))
    best = votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    needing = companies.where(F.col("city").isNull() & F.col("zip").isNotNull()).select("id", "zip")
    return needing.join(best, "zip", "left").select(
        "id", "zip", "filled_city", F.coalesce("donors", F.lit(0)).alias("donors")
    )
