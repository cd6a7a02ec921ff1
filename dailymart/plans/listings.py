"""Listing analytics over the weekly snapshots.

Queries take ``(spark, base)`` where ``base`` holds ``listings``. "France" rows are
those whose ``column_19`` is exactly 'France'; the latest export is the newest
``export_date``. The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.operators import history
from dailymart.operators import listings as ops
from dailymart.operators.counts import france, latest_export_date, of_export
from dailymart.sources.tables import read_table

_LATEST = "(SELECT max(export_date) FROM listings)"
_FR = "column_19 = 'France'"


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


def _latest_france(spark: SparkSession, base: str) -> DataFrame:
    listings = _listings(spark, base)
    return france(of_export(listings, latest_export_date(listings)))


def room_type_mix_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Room-type mix of France listings per city key and export."""
    return ops.room_type_mix(france(_listings(spark, base)))


ROOM_TYPE_MIX_BY_CITY_SQL = f"""
WITH t AS (SELECT export_date, upper(city) AS city, room_type, count(DISTINCT id) AS nb_listings
           FROM listings WHERE {_FR} GROUP BY 1, 2, 3),
c AS (SELECT export_date, upper(city) AS city, count(DISTINCT id) AS total FROM listings WHERE {_FR} GROUP BY 1, 2)
SELECT t.export_date, t.city, t.room_type, t.nb_listings, t.nb_listings::DOUBLE / c.total AS share
FROM t JOIN c ON t.export_date = c.export_date AND t.city IS NOT DISTINCT FROM c.city
"""


def review_activity_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Listings reviewed in the past year and never reviewed, per city key and export."""
    return ops.review_activity(france(_listings(spark, base)))


REVIEW_ACTIVITY_BY_CITY_SQL = f"""
SELECT export_date, upper(city) AS city, count(DISTINCT id) AS nb_listings,
  count(DISTINCT id) FILTER (WHERE last_review BETWEEN export_date - INTERVAL 365 DAY AND export_date) AS nb_reviewed_12m,
  count(DISTINCT id) FILTER (WHERE number_of_reviews = 0) AS nb_never_reviewed
FROM listings WHERE {_FR} GROUP BY 1, 2
"""


def availability_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of availability per city key,
    latest export, every France row counted."""
    rows = _latest_france(spark, base).where(F.col("availability_365").isNotNull())
    keyed = rows.select(ops.key(), "availability_365")
    return ops.nearest_rank_percentiles(keyed, "availability_365")


AVAILABILITY_PERCENTILES_SQL = f"""
WITH r AS (SELECT upper(city) AS city, availability_365 AS v FROM listings
           WHERE export_date = {_LATEST} AND {_FR} AND availability_365 IS NOT NULL),
n AS (SELECT city, count(*) AS n, avg(v) AS mean FROM r GROUP BY city),
k AS (SELECT r.city, r.v, (SELECT count(*) FROM r r2 WHERE r2.city IS NOT DISTINCT FROM r.city AND r2.v <= r.v) AS cum
      FROM (SELECT DISTINCT city, v FROM r) r)
SELECT n.city, n.n,
  (SELECT min(v) FROM k WHERE k.city IS NOT DISTINCT FROM n.city AND k.cum >= ceil(n.n * 0.5)) AS p50,
  (SELECT min(v) FROM k WHERE k.city IS NOT DISTINCT FROM n.city AND k.cum >= (n.n * 9 + 9) // 10) AS p90,
  n.mean
FROM n
"""


def approx_minimum_nights_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of minimum nights per city key,
    latest export, from quantile sketches."""
    rows = _latest_france(spark, base).where(F.col("minimum_nights").isNotNull())
    return ops.approx_percentiles(rows.select(ops.key(), "minimum_nights"), "minimum_nights")


def approx_heavy_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts holding at least 1% of an export's rows, with their share."""
    return ops.heavy_hosts(_listings(spark, base))


APPROX_HEAVY_HOSTS_SQL = """
WITH h AS (SELECT export_date, host_id, count(*) AS c FROM listings GROUP BY 1, 2),
n AS (SELECT export_date, count(*) AS n FROM listings GROUP BY 1)
SELECT h.export_date, h.host_id, h.c::DOUBLE AS est_rows, h.c::DOUBLE / n.n AS share
FROM h JOIN n USING (export_date) WHERE h.c >= 0.01 * n.n
"""


def export_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Listing ids occurring more than once within the same weekly export."""
    return ops.duplicate_ids(_listings(spark, base))


EXPORT_DUPLICATE_IDS_SQL = """
SELECT export_date, id, count(*) AS n_rows, count(DISTINCT city) AS n_city_spellings,
  count(DISTINCT {'a': name, 'b': host_id, 'c': neighbourhood, 'd': room_type, 'e': minimum_nights,
                  'f': number_of_reviews, 'g': last_review, 'h': reviews_per_month,
                  'i': calculated_host_listings_count, 'j': availability_365, 'k': updated_date,
                  'l': city, 'm': column_19, 'n': coordinates, 'o': column_20}) = 1 AS identical
FROM listings GROUP BY export_date, id HAVING count(*) > 1
"""


def export_attribute_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null and distinct counts of every listing column per weekly export."""
    return ops.attribute_profile(_listings(spark, base))


def _profile_sql() -> str:
    parts = []
    for c in ("id", "name", "host_id", "neighbourhood", "room_type", "minimum_nights", "number_of_reviews",
              "last_review", "reviews_per_month", "calculated_host_listings_count", "availability_365",
              "updated_date", "city", "column_19", "coordinates", "column_20"):
        parts.append(
            f"SELECT export_date, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
            f"count(DISTINCT {c}) AS n_distinct FROM listings GROUP BY export_date"
        )
    return "\nUNION ALL\n".join(parts)


EXPORT_ATTRIBUTE_PROFILE_SQL = _profile_sql()


def host_portfolios(spark: SparkSession, base: str) -> DataFrame:
    """Size and spread of each host's portfolio in every weekly export."""
    return ops.host_portfolios(_listings(spark, base))


HOST_PORTFOLIOS_SQL = """
SELECT export_date, host_id, count(DISTINCT id) AS n_listings, count(DISTINCT upper(city)) AS n_cities,
  count(DISTINCT room_type) AS n_room_types, max(calculated_host_listings_count) AS reported_max
FROM listings GROUP BY 1, 2
"""


def host_count_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Hosts whose reported listing count disagrees with the listings present."""
    return ops.host_count_mismatch(_listings(spark, base))


HOST_COUNT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT export_date, host_id, count(DISTINCT id) AS actual, min(calculated_host_listings_count) AS reported_min,
    max(calculated_host_listings_count) AS reported_max FROM listings GROUP BY 1, 2)
WHERE reported_min IS NOT NULL AND (reported_min <> actual OR reported_max <> actual)
"""


def host_growth_top(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The twenty hosts whose distinct listings grew most from the first to the
    latest export."""
    listings = _listings(spark, base)
    bounds = listings.agg(F.min("export_date"), F.max("export_date")).first()
    return ops.host_growth(listings, bounds[0], bounds[1], k)


HOST_GROWTH_TOP_SQL = """
WITH a AS (SELECT host_id, count(DISTINCT id) AS n FROM listings WHERE export_date = (SELECT min(export_date) FROM listings) GROUP BY 1),
b AS (SELECT host_id, count(DISTINCT id) AS n FROM listings WHERE export_date = (SELECT max(export_date) FROM listings) GROUP BY 1),
g AS (SELECT coalesce(a.host_id, b.host_id) AS host_id, coalesce(a.n, 0) AS n_first, coalesce(b.n, 0) AS n_last,
             coalesce(b.n, 0) - coalesce(a.n, 0) AS growth FROM a FULL JOIN b ON a.host_id = b.host_id)
SELECT host_rank::INTEGER AS host_rank, host_id, n_first, n_last, growth FROM (
  SELECT row_number() OVER (ORDER BY growth DESC, host_id ASC) AS host_rank, * FROM g) WHERE host_rank <= 20
"""


def host_multi_city(spark: SparkSession, base: str) -> DataFrame:
    """Hosts with France listings in more than one city key in the latest export."""
    return ops.host_multi_city(_latest_france(spark, base))


HOST_MULTI_CITY_SQL = f"""
SELECT host_id, count(DISTINCT upper(city)) AS n_cities, list_sort(list(DISTINCT upper(city))) AS cities,
  count(DISTINCT id) AS n_listings
FROM listings WHERE export_date = {_LATEST} AND {_FR} AND city IS NOT NULL
GROUP BY host_id HAVING count(DISTINCT upper(city)) >= 2
"""


def host_concentration_by_city(spark: SparkSession, base: str) -> DataFrame:
    """How concentrated each city key's France listings are among hosts, latest export."""
    return ops.host_concentration(_latest_france(spark, base))


HOST_CONCENTRATION_BY_CITY_SQL = f"""
WITH r AS (SELECT DISTINCT upper(city) AS city, host_id, id FROM listings
           WHERE export_date = {_LATEST} AND {_FR} AND city IS NOT NULL),
h AS (SELECT city, host_id, count(*) AS c FROM r GROUP BY 1, 2),
k AS (SELECT city, count(*) AS n_hosts, sum(c) AS total, max(c) AS top, sum(c * c) AS sq FROM h GROUP BY 1),
l AS (SELECT city, count(DISTINCT id) AS n_listings FROM r GROUP BY 1)
SELECT k.city, l.n_listings, k.n_hosts, k.top::DOUBLE / k.total AS top_host_share, k.sq::DOUBLE / (k.total * k.total) AS hhi
FROM k JOIN l USING (city)
"""


def neighbourhood_counts(spark: SparkSession, base: str) -> DataFrame:
    """France listings per city key and neighbourhood for each export."""
    return ops.neighbourhood_counts(france(_listings(spark, base)))


NEIGHBOURHOOD_COUNTS_SQL = f"""
SELECT export_date, upper(city) AS city, neighbourhood, count(DISTINCT id) AS nb_listings
FROM listings WHERE {_FR} GROUP BY 1, 2, 3
"""


def coordinate_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the latest export (all countries) with missing coordinates or
    coordinates outside mainland France and Corsica."""
    listings = _listings(spark, base)
    return ops.coordinate_outliers(of_export(listings, latest_export_date(listings)))


COORDINATE_OUTLIERS_SQL = f"""
SELECT id, column_19, coordinates.lon AS lon, coordinates.lat AS lat,
  CASE WHEN coordinates IS NULL OR coordinates.lon IS NULL OR coordinates.lat IS NULL THEN 'missing' ELSE 'outside' END AS reason
FROM listings WHERE export_date = {_LATEST}
  AND (coordinates IS NULL OR coordinates.lon IS NULL OR coordinates.lat IS NULL
       OR coordinates.lon NOT BETWEEN -5.5 AND 9.7 OR coordinates.lat NOT BETWEEN 41.2 AND 51.2)
"""


def geo_grid_density(spark: SparkSession, base: str) -> DataFrame:
    """Distinct France listings per 0.1-degree grid square and export."""
    return ops.grid_density(france(_listings(spark, base)))


GEO_GRID_DENSITY_SQL = f"""
SELECT export_date, CAST(floor(coordinates.lon / CAST(0.1 AS DOUBLE)) AS INTEGER) AS cell_lon,
  CAST(floor(coordinates.lat / CAST(0.1 AS DOUBLE)) AS INTEGER) AS cell_lat, count(DISTINCT id) AS nb_listings
FROM listings WHERE {_FR} AND coordinates.lon IS NOT NULL AND coordinates.lat IS NOT NULL GROUP BY 1, 2, 3
"""


def listing_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Listings added, removed or changed between consecutive weekly exports."""
    return history.snapshot_changes(_listings(spark, base))


LISTING_SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT export_date, lead(export_date) OVER (ORDER BY export_date) AS next_date,
                  row_number() OVER (ORDER BY export_date) AS no FROM (SELECT DISTINCT export_date FROM listings)),
s AS (SELECT export_date, id, list_sort(list(DISTINCT {'a': name, 'b': host_id, 'c': neighbourhood, 'd': room_type,
        'e': minimum_nights, 'f': city, 'g': column_19})) AS t FROM listings GROUP BY 1, 2),
cur AS (SELECT s.* FROM s JOIN d USING (export_date) WHERE d.no > 1),
prev AS (SELECT d.next_date AS export_date, s.id, s.t FROM s JOIN d USING (export_date) WHERE d.next_date IS NOT NULL)
SELECT coalesce(cur.export_date, prev.export_date) AS export_date, coalesce(cur.id, prev.id) AS id,
  CASE WHEN prev.id IS NULL THEN 'added' WHEN cur.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL JOIN prev ON cur.export_date = prev.export_date AND cur.id = prev.id
WHERE prev.id IS NULL OR cur.id IS NULL OR cur.t IS DISTINCT FROM prev.t
"""


def listing_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Presence summary of every listing across the weekly exports."""
    listings = _listings(spark, base)
    return history.latest_state(listings, latest_export_date(listings))


LISTING_LATEST_STATE_SQL = f"""
SELECT id, min(export_date) AS first_seen, max(export_date) AS last_seen, count(DISTINCT export_date) AS n_exports,
  max(export_date) = {_LATEST} AS active
FROM listings GROUP BY id
"""


def listing_churn_by_city(spark: SparkSession, base: str) -> DataFrame:
    """New and delisted France listings per city key between consecutive exports."""
    return history.churn_by_city(france(_listings(spark, base)))


LISTING_CHURN_BY_CITY_SQL = f"""
WITH d AS (SELECT export_date, lead(export_date) OVER (ORDER BY export_date) AS next_date,
                  row_number() OVER (ORDER BY export_date) AS no FROM (SELECT DISTINCT export_date FROM listings WHERE {_FR})),
k AS (SELECT DISTINCT export_date, upper(city) AS city, id FROM listings WHERE {_FR}),
i AS (SELECT DISTINCT export_date, id FROM k),
a AS (SELECT k.export_date, k.city, k.id FROM k JOIN d USING (export_date)
      WHERE d.no > 1 AND NOT EXISTS (SELECT 1 FROM i JOIN d d2 ON i.export_date = d2.export_date
                                     WHERE d2.next_date = k.export_date AND i.id = k.id)),
r AS (SELECT d.next_date AS export_date, k.city, k.id FROM k JOIN d USING (export_date)
      WHERE d.next_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM i WHERE i.export_date = d.next_date AND i.id = k.id))
SELECT export_date, city, count(*) FILTER (WHERE added) AS n_added, count(*) FILTER (WHERE NOT added) AS n_removed
FROM (SELECT *, true AS added FROM a UNION ALL SELECT *, false FROM r) GROUP BY 1, 2
"""


def listing_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many listings of each first-seen export remain in every later export."""
    return history.cohort_retention(_listings(spark, base))


LISTING_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT id, export_date FROM listings),
c AS (SELECT id, min(export_date) AS cohort_date FROM p GROUP BY id),
n AS (SELECT c.cohort_date, p.export_date, count(*) AS n FROM p JOIN c USING (id) GROUP BY 1, 2),
g AS (SELECT s.cohort_date, d.export_date FROM (SELECT DISTINCT cohort_date FROM c) s
      JOIN (SELECT DISTINCT export_date FROM listings) d ON d.export_date >= s.cohort_date)
SELECT g.cohort_date, g.export_date, coalesce(n.n, 0) AS n_present
FROM g LEFT JOIN n ON g.cohort_date = n.cohort_date AND g.export_date = n.export_date
"""


def listing_scd2_history(spark: SparkSession, base: str) -> DataFrame:
    """Slowly changing history of listing attributes, with validity intervals
    built from the weekly snapshots."""
    return history.scd2_history(_listings(spark, base))


def host_churn_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Hosts entering and leaving each city key between consecutive exports,
    France listings only."""
    return history.host_churn_by_city(france(_listings(spark, base)))


HOST_CHURN_BY_CITY_SQL = """
WITH d AS (SELECT export_date, lead(export_date) OVER (ORDER BY export_date) AS next_date,
                  row_number() OVER (ORDER BY export_date) AS no
           FROM (SELECT DISTINCT export_date FROM listings WHERE column_19 = 'France')),
p AS (SELECT DISTINCT export_date, upper(city) AS city, host_id FROM listings WHERE column_19 = 'France' AND city IS NOT NULL),
b AS (SELECT d.next_date AS export_date, p.city, p.host_id FROM p JOIN d USING (export_date) WHERE d.next_date IS NOT NULL),
e AS (SELECT p.* FROM p JOIN d USING (export_date) WHERE d.no > 1
      AND NOT EXISTS (SELECT 1 FROM b WHERE b.export_date = p.export_date AND b.city = p.city AND b.host_id = p.host_id)),
l AS (SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.export_date = b.export_date AND p.city = b.city AND p.host_id = b.host_id))
SELECT export_date, city, count(*) FILTER (WHERE entering) AS n_hosts_entering, count(*) FILTER (WHERE NOT entering) AS n_hosts_leaving
FROM (SELECT *, true AS entering FROM e UNION ALL SELECT *, false FROM l) GROUP BY 1, 2
"""
