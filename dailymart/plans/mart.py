"""City mart queries: exact and approximate distinct counts per city.

Each query takes ``(spark, base)`` where ``base`` is the folder holding the input
tables, and returns a DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailymart.functions import city_key, fold_city_text
from dailymart.operators.counts import (
    approx_distinct_per_city,
    city_mart,
    distinct_per_city,
    france,
    full_join_counts,
    latest_export_date,
    of_export,
    ratio,
)
from dailymart.sources.tables import read_table


def _listings_of(spark: SparkSession, base: str, export_date=None) -> DataFrame:
    listings = read_table(spark, base, "listings")
    if export_date is None:
        export_date = latest_export_date(listings)
    return france(of_export(listings, export_date))


def city_monitoring(spark: SparkSession, base: str, export_date=None) -> DataFrame:
    """Flagship mart: per upper-cased city, distinct France listings of one export
    (the latest by default) and distinct companies, full-outer-joined."""
    companies = read_table(spark, base, "companies")
    return city_mart(_listings_of(spark, base, export_date), companies)


CITY_MONITORING_SQL = """
WITH l AS (
  SELECT upper(city) AS city, count(DISTINCT id) AS nb_listings FROM listings
  WHERE export_date = (SELECT max(export_date) FROM listings) AND column_19 = 'France'
  GROUP BY upper(city)),
c AS (SELECT upper(city) AS city, count(DISTINCT id) AS nb_customers FROM companies GROUP BY upper(city))
SELECT coalesce(l.city, c.city) AS city, nb_listings, nb_customers
FROM l FULL JOIN c ON l.city = c.city
"""


def listings_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Distinct France listings per upper-cased city for every weekly export."""
    listings = france(read_table(spark, base, "listings"))
    return distinct_per_city(listings, "nb_listings", by=("export_date",))


LISTINGS_PER_CITY_SQL = """
SELECT export_date, upper(city) AS city, count(DISTINCT id) AS nb_listings
FROM listings WHERE column_19 = 'France' GROUP BY export_date, upper(city)
"""


def customers_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer companies per upper-cased city."""
    return distinct_per_city(read_table(spark, base, "companies"), "nb_customers")


CUSTOMERS_PER_CITY_SQL = """
SELECT upper(city) AS city, count(DISTINCT id) AS nb_customers FROM companies GROUP BY upper(city)
"""


def approx_city_monitoring(spark: SparkSession, base: str, export_date=None) -> DataFrame:
    """The city mart with HyperLogLog++ distinct counts."""
    companies = read_table(spark, base, "companies")
    return city_mart(_listings_of(spark, base, export_date), companies, approx=True)


def approx_listings_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct France listings per city and export."""
    listings = france(read_table(spark, base, "listings"))
    return approx_distinct_per_city(listings, "nb_listings_approx", by=("export_date",))


def approx_distinct_hosts_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct hosts per city and export."""
    listings = france(read_table(spark, base, "listings"))
    return approx_distinct_per_city(
        listings, "nb_hosts_approx", id_col="host_id", by=("export_date",)
    )


def top_cities_by_listings(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with most France listings per export; ties by city text.

    The window runs over per-city counts, one row per city, and Spark keeps only
    the top ``k`` rows per export on each task before the final ranking.
    """
    listings = france(read_table(spark, base, "listings")).where(F.col("city").isNotNull())
    counts = distinct_per_city(listings, "nb_listings", by=("export_date",))
    w = Window.partitionBy("export_date").orderBy(F.desc("nb_listings"), F.asc("city"))
    return (
        counts.withColumn("city_rank", F.row_number().over(w))
        .where(F.col("city_rank") <= k)
        .select("export_date", "city_rank", "city", "nb_listings")
    )


TOP_CITIES_BY_LISTINGS_SQL = """
SELECT export_date, city_rank::INTEGER AS city_rank, city, nb_listings FROM (
  SELECT *, row_number() OVER (PARTITION BY export_date ORDER BY nb_listings DESC, city ASC) AS city_rank
  FROM (SELECT export_date, upper(city) AS city, count(DISTINCT id) AS nb_listings FROM listings
        WHERE column_19 = 'France' AND city IS NOT NULL GROUP BY 1, 2))
WHERE city_rank <= 10
"""


def customer_coverage_ratio(spark: SparkSession, base: str, export_date=None) -> DataFrame:
    """Customers per listing for cities present on both sides of the mart."""
    mart = city_monitoring(spark, base, export_date)
    both = mart.where(
        F.col("city").isNotNull() & F.col("nb_listings").isNotNull() & F.col("nb_customers").isNotNull()
    )
    return both.withColumn("customers_per_listing", ratio(F.col("nb_customers"), F.col("nb_listings")))


CUSTOMER_COVERAGE_RATIO_SQL = f"""
SELECT city, nb_listings, nb_customers, nb_customers::DOUBLE / nb_listings AS customers_per_listing
FROM ({CITY_MONITORING_SQL}) m
WHERE city IS NOT NULL AND nb_listings IS NOT NULL AND nb_customers IS NOT NULL
"""


def mart_reconciliation(spark: SparkSession, base: str, export_date=None) -> DataFrame:
    """One row reconciling the mart's totals with its two inputs.

    Three one-row aggregates are stacked and folded by a final global aggregate,
    so no join is needed to put them side by side.
    """
    listings = read_table(spark, base, "listings")
    if export_date is None:
        export_date = latest_export_date(listings)
    rows = france(of_export(listings, export_date))
    companies = read_table(spark, base, "companies")
    mart = city_mart(rows, companies)
    empty = F.lit(None).cast("bigint")
    parts = [
        mart.agg(
            F.sum("nb_customers").alias("sum_customers"),
            F.sum("nb_listings").alias("sum_listings"),
            F.count(F.when(F.col("city").isNull(), 1)).alias("n_null_rows"),
        ).select("sum_customers", "sum_listings", "n_null_rows", empty.alias("n_companies"), empty.alias("n_france_ids")),
        companies.agg(F.count(F.lit(1)).alias("n_companies")).select(
            empty.alias("sum_customers"), empty.alias("sum_listings"), empty.alias("n_null_rows"),
            "n_companies", empty.alias("n_france_ids")),
        rows.agg(F.count_distinct("id").alias("n_france_ids")).select(
            empty.alias("sum_customers"), empty.alias("sum_listings"), empty.alias("n_null_rows"),
            empty.alias("n_companies"), "n_france_ids"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    folded = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return folded.select(
        F.lit(export_date).cast("date").alias("export_date"),
        F.coalesce("sum_customers", F.lit(0)).cast("bigint").alias("sum_customers"),
        "n_companies",
        (F.coalesce("sum_customers", F.lit(0)) == F.col("n_companies")).alias("customers_balanced"),
        F.coalesce("sum_listings", F.lit(0)).cast("bigint").alias("sum_listings"),
        "n_france_ids",
        (F.coalesce("sum_listings", F.lit(0)) - F.col("n_france_ids")).cast("bigint").alias("extra_listing_keys"),
        "n_null_rows",
    )


MART_RECONCILIATION_SQL = f"""
WITH m AS ({CITY_MONITORING_SQL}),
e AS (SELECT max(export_date) AS d FROM listings)
SELECT (SELECT d FROM e) AS export_date,
  coalesce((SELECT sum(nb_customers) FROM m), 0)::BIGINT AS sum_customers,
  (SELECT count(*) FROM companies) AS n_companies,
  coalesce((SELECT sum(nb_customers) FROM m), 0) = (SELECT count(*) FROM companies) AS customers_balanced,
  coalesce((SELECT sum(nb_listings) FROM m), 0)::BIGINT AS sum_listings,
  (SELECT count(DISTINCT id) FROM listings WHERE export_date = (SELECT d FROM e) AND column_19 = 'France') AS n_france_ids,
  (coalesce((SELECT sum(nb_listings) FROM m), 0) - (SELECT count(DISTINCT id) FROM listings
     WHERE export_date = (SELECT d FROM e) AND column_19 = 'France'))::BIGINT AS extra_listing_keys,
  (SELECT count(*) FROM m WHERE city IS NULL) AS n_null_rows
"""


def _folded_counts(pairs: DataFrame, mapping: DataFrame, out: str) -> DataFrame:
    # Rows without a city skip the join: they would all hash to one task there,
    # and their key is NULL anyway.
    named = pairs.where(F.col("city").isNotNull()).join(mapping, on="city").select("folded", "id")
    unnamed = pairs.where(F.col("city").isNull()).select(F.lit(None).cast("string").alias("folded"), "id")
    keyed = named.unionByName(unnamed)
    return keyed.groupBy(F.col("folded").alias("city")).agg(F.count_distinct("id").alias(out))


def canonical_city_monitoring(spark: SparkSession, base: str, export_date=None) -> DataFrame:
    """The city mart with accent, case, padding and hyphen variants folded together.

    Folding needs Unicode decomposition, which Spark has no built-in for, so the
    pandas UDF runs once per distinct spelling; rows reach it only through a join
    on the small spelling-to-key mapping. Distinct (city, id) pairs are taken
    first so the join carries as few rows as possible.
    """
    listings = _listings_of(spark, base, export_date).select("city", "id").distinct()
    companies = read_table(spark, base, "companies").select("city", "id").distinct()
    spellings = listings.select("city").union(companies.select("city")).where(F.col("city").isNotNull()).distinct()
    mapping = spellings.select("city", fold_city_text(F.col("city")).alias("folded"))
    left = _folded_counts(listings, mapping, "nb_listings")
    right = _folded_counts(companies, mapping, "nb_customers")
    return full_join_counts(left, right).select("city", "nb_listings", "nb_customers")


def city_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased city keys that more than one exact spelling maps to.

    Rows are first counted per exact spelling on each side, so the grouping by
    key only sees one row per spelling.
    """
    listings = (
        read_table(spark, base, "listings").where(F.col("city").isNotNull())
        .groupBy("city").agg(F.count(F.lit(1)).alias("n_listing_rows"))
        .withColumn("n_companies", F.lit(0).cast("bigint"))
    )
    companies = (
        read_table(spark, base, "companies").where(F.col("city").isNotNull())
        .groupBy("city").agg(F.count(F.lit(1)).alias("n_companies"))
        .withColumn("n_listing_rows", F.lit(0).cast("bigint"))
    )
    spellings = listings.unionByName(companies)
    per_key = spellings.groupBy(city_key(F.col("city")).alias("city_key")).agg(
        F.array_sort(F.collect_set("city")).alias("spellings"),
        F.sum("n_listing_rows").cast("bigint").alias("n_listing_rows"),
        F.sum("n_companies").cast("bigint").alias("n_companies"),
    )
    return per_key.where(F.size("spellings") > 1)


CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT city, count(*) AS nl, 0 AS nc FROM listings WHERE city IS NOT NULL GROUP BY city
  UNION ALL
  SELECT city, 0 AS nl, count(*) AS nc FROM companies WHERE city IS NOT NULL GROUP BY city)
SELECT upper(city) AS city_key, list_sort(list(DISTINCT city)) AS spellings,
       sum(nl)::BIGINT AS n_listing_rows, sum(nc)::BIGINT AS n_companies
FROM s GROUP BY upper(city) HAVING count(DISTINCT city) > 1
"""
