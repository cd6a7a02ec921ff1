"""Listing identity, market areas and churn: graph and model jobs over ``listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.operators import graph, learn
from dailymart.operators.counts import france, latest_export_date, of_export
from dailymart.sources.tables import read_table

# A registration links listings when it is this many ASCII digits or more.
MIN_REGISTRATION_DIGITS = 10


def identity_links(rows: DataFrame) -> DataFrame:
    """Star edges between ids sharing a digit-only registration, or a host and a
    position rounded to four decimals (half away from zero)."""
    registration = rows.where(F.col("column_20").rlike(f"^[0-9]{{{MIN_REGISTRATION_DIGITS},}}\\z")).select(
        "id", "column_20"
    ).distinct()
    position = rows.select(
        "id",
        "host_id",
        F.round("coordinates.lon", 4).alias("_lon"),
        F.round("coordinates.lat", 4).alias("_lat"),
    ).where(F.col("_lon").isNotNull() & F.col("_lat").isNotNull()).distinct()
    return graph.star_edges(registration, ["column_20"]).unionByName(
        graph.star_edges(position, ["host_id", "_lon", "_lat"])
    )


def listing_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Listings of the latest export that are probably one dwelling, grouped
    transitively; each id with its group's smallest id and size."""
    listings = read_table(spark, base, "listings")
    rows = of_export(listings, latest_export_date(listings))
    return graph.components(rows.select("id"), identity_links(rows))


def listing_geo_clusters(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """France listing positions of the latest export clustered into ``k`` market areas."""
    listings = read_table(spark, base, "listings")
    return learn.geo_clusters(france(of_export(listings, latest_export_date(listings))), k=k)


def listing_churn_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each listing of the latest export is gone from the next
    one, from a logistic model fitted on all earlier pairs of exports."""
    scored, _ = learn.churn_scores(read_table(spark, base, "listings"))
    return scored
