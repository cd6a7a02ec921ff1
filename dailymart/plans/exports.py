"""The raw NDJSON export: parsing, quarantine, country profile and the daily refresh.

Queries take ``(spark, base)`` where ``base`` holds ``export_lines`` (one row per
raw line with its export's date) and, for the snapshot diff, ``listings``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.operators.counts import FRANCE, france, latest_export_date, of_export
from dailymart.plans.runs import run_warehouse
from dailymart.schemas import LISTING, LISTING_COLUMNS
from dailymart.session import cut_lineage
from dailymart.sinks.warehouse import Warehouse, land_text
from dailymart.sources.export import key_types, parse_export_lines, refusal_reason
from dailymart.sources.tables import read_table, spread, stream_table
from dailymart.streaming.exports import read_counts, read_history, start_city_counts, start_landing


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return parse_export_lines(spread(read_table(spark, base, "export_lines")))


def export_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line that is a JSON object, typed, with a validity flag."""
    parsed = _parsed(spark, base).where("is_object")
    return parsed.select(
        "export_date", "id", "host_id", "name", "city", "column_19", "room_type",
        "minimum_nights", "availability_365", "last_review", "coordinates", "valid",
    )


# Lines typed the way the load types them; the export oracles build on it.
_PARSE_CTE = r"""
p AS (
  SELECT export_date, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM export_lines),
r AS (
  SELECT export_date, line, is_object,
    json_extract_string(line, '$.id') AS id_r, json_extract_string(line, '$.name') AS name_r,
    json_extract_string(line, '$.host_id') AS host_r, json_extract_string(line, '$.neighbourhood') AS neigh_r,
    json_extract_string(line, '$.room_type') AS room_r, json_extract_string(line, '$.minimum_nights') AS mn_r,
    json_extract_string(line, '$.number_of_reviews') AS nr_r, json_extract_string(line, '$.last_review') AS lr_r,
    json_extract_string(line, '$.reviews_per_month') AS rpm_r,
    json_extract_string(line, '$.calculated_host_listings_count') AS chl_r,
    json_extract_string(line, '$.availability_365') AS av_r, json_extract_string(line, '$.updated_date') AS ud_r,
    json_extract_string(line, '$.city') AS city_r, json_extract_string(line, '$.column_19') AS c19_r,
    json_extract_string(line, '$.coordinates') AS co_r, json_extract_string(line, '$.column_20') AS c20_r
  FROM p WHERE is_object),
c AS (
  SELECT *,
    CASE WHEN regexp_matches(id_r, '^-?[0-9]+$') THEN try_cast(id_r AS BIGINT) END AS id,
    CASE WHEN regexp_matches(host_r, '^-?[0-9]+$') THEN try_cast(host_r AS BIGINT) END AS host_id,
    CASE WHEN regexp_matches(mn_r, '^-?[0-9]+$') THEN try_cast(mn_r AS BIGINT) END AS minimum_nights,
    CASE WHEN regexp_matches(nr_r, '^-?[0-9]+$') THEN try_cast(nr_r AS BIGINT) END AS number_of_reviews,
    CASE WHEN regexp_matches(chl_r, '^-?[0-9]+$') THEN try_cast(chl_r AS BIGINT) END AS calculated_host_listings_count,
    CASE WHEN regexp_matches(av_r, '^-?[0-9]+$') THEN try_cast(av_r AS BIGINT) END AS availability_365,
    CASE WHEN regexp_matches(rpm_r, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(rpm_r AS DOUBLE) END AS reviews_per_month,
    CASE WHEN regexp_matches(lr_r, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(lr_r, '%Y-%m-%d') AS DATE) END AS last_review,
    CASE WHEN regexp_matches(ud_r, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(ud_r, '%Y-%m-%d') AS DATE) END AS updated_date,
    CASE WHEN starts_with(co_r, '{') AND json_valid(co_r) THEN json_extract_string(co_r, '$.lon') END AS lon_r,
    CASE WHEN starts_with(co_r, '{') AND json_valid(co_r) THEN json_extract_string(co_r, '$.lat') END AS lat_r
  FROM r),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(lon_r, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(lon_r AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(lat_r, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(lat_r AS DOUBLE) END AS lat
  FROM c),
v AS (
  SELECT *,
    co_r IS NULL OR (starts_with(co_r, '{') AND coalesce(json_valid(co_r), false)
                     AND (lon_r IS NULL OR lon IS NOT NULL) AND (lat_r IS NULL OR lat IS NOT NULL)) AS coord_ok
  FROM t),
typed AS (
  SELECT export_date, line, id, name_r AS name, host_id, neigh_r AS neighbourhood, room_r AS room_type,
    minimum_nights, number_of_reviews, last_review, reviews_per_month, calculated_host_listings_count,
    availability_365, updated_date, city_r AS city, c19_r AS column_19,
    CASE WHEN co_r IS NOT NULL AND coord_ok THEN {'lon': lon, 'lat': lat} END AS coordinates,
    c20_r AS column_20,
    CASE WHEN id_r IS NULL THEN 'missing' WHEN id IS NULL THEN 'bad' ELSE 'ok' END AS id_state,
    CASE WHEN host_r IS NULL THEN 'missing' WHEN host_id IS NULL THEN 'bad' ELSE 'ok' END AS host_state,
    NOT coord_ok OR (mn_r IS NOT NULL AND minimum_nights IS NULL) OR (nr_r IS NOT NULL AND number_of_reviews IS NULL)
      OR (chl_r IS NOT NULL AND calculated_host_listings_count IS NULL) OR (av_r IS NOT NULL AND availability_365 IS NULL)
      OR (rpm_r IS NOT NULL AND reviews_per_month IS NULL) OR (lr_r IS NOT NULL AND last_review IS NULL)
      OR (ud_r IS NOT NULL AND updated_date IS NULL) AS bad_value
  FROM v),
vt AS (SELECT *, id_state = 'ok' AND host_state = 'ok' AND NOT bad_value AS valid FROM typed),
verdict AS (
  SELECT p.export_date, bool_or(NOT p.is_object OR (vt.column_19 = 'France' AND NOT vt.valid)) AS rejected
  FROM p LEFT JOIN vt ON p.export_date = vt.export_date AND p.line = vt.line AND p.is_object
  GROUP BY p.export_date)
"""

EXPORT_PARSE_SQL = f"""
WITH {_PARSE_CTE}
SELECT export_date, id, host_id, name, city, column_19, room_type, minimum_nights, availability_365,
       last_review, coordinates, valid FROM vt
"""


def export_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that would make their export's load fail, with the first reason."""
    parsed = _parsed(spark, base)
    return parsed.select("export_date", "line", refusal_reason().alias("reason")).where(F.col("reason").isNotNull())


EXPORT_QUARANTINE_SQL = f"""
WITH {_PARSE_CTE}
SELECT export_date, line, 'not_json' AS reason FROM p WHERE NOT is_object
UNION ALL
SELECT export_date, line, CASE WHEN id_state = 'missing' THEN 'missing_id' WHEN id_state = 'bad' THEN 'bad_id'
  WHEN host_state = 'missing' THEN 'missing_host' WHEN host_state = 'bad' THEN 'bad_host' ELSE 'bad_value' END
FROM vt WHERE NOT valid
"""


def export_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """The keys and value types that each raw export carries, beside the declared
    listing schema, so changes at the source show before they break a load."""
    found = key_types(spread(read_table(spark, base, "export_lines")))
    return found.withColumn("declared", F.col("key").isin(LISTING_COLUMNS))


def export_country_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Lines and distinct integer ids per export and exact country text."""
    parsed = _parsed(spark, base).where("is_object")
    return parsed.groupBy("export_date", F.col("column_19").alias("country")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("id").alias("n_ids"),
    ).withColumn("kept", F.coalesce(F.col("country") == F.lit(FRANCE), F.lit(False)))


EXPORT_COUNTRY_BREAKDOWN_SQL = f"""
WITH {_PARSE_CTE}
SELECT export_date, column_19 AS country, count(*) AS n_lines, count(DISTINCT id) AS n_ids,
       coalesce(column_19 = 'France', false) AS kept
FROM vt GROUP BY export_date, column_19
"""


def _breaks_load() -> Column:
    """Whether a parsed line makes its export's load fail: no JSON object, or an invalid France line."""
    return F.coalesce(~F.col("is_object") | ((F.col("column_19") == F.lit(FRANCE)) & ~F.col("valid")), F.lit(False))


def export_verdicts(parsed: DataFrame) -> DataFrame:
    """Per export date: rejected when a line is not JSON or a France line is invalid."""
    return parsed.groupBy("export_date").agg(F.max(_breaks_load()).alias("rejected"))


def refresh_listings(
    warehouse: Warehouse, listings_table: str, lines: DataFrame, day: dt.date, landing_root: str
) -> bool:
    """Load one day's export into ``listings_table``; returns whether it loaded.

    The day's France lines are kept unmodified in ``landing_root/yyyyMMdd``, the
    whole export is checked, and only an export without a bad line replaces the
    table. A rejected export leaves the table as it was. Each line is parsed once.
    """
    day_lines = spread(lines.where(F.col("export_date") == F.lit(day)))
    parsed = parse_export_lines(day_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdict = export_verdicts(parsed).first()
        land_text(france(parsed).select("line"), landing_root, day)
        if verdict is None or verdict["rejected"]:
            return False
        warehouse.replace_table(listings_table, france(parsed).select(*LISTING_COLUMNS))
        return True
    finally:
        parsed.unpersist()


def latest_export_line_date(spark: SparkSession, base: str):
    return read_table(spark, base, "export_lines").select(F.max("export_date")).first()[0]


def listings_refresh(
    spark: SparkSession, base: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one day's export (the newest by default) into the listings table.

    Returns the table after the job: the France lines of the day. A rejected export
    leaves what was there, which is nothing in a new warehouse.
    """
    if day is None:
        day = latest_export_line_date(spark, base)
    wh = warehouse or run_warehouse(spark, "listings_refresh")
    table = wh.ensure_table(wh.raw, "listings", LISTING)
    refresh_listings(wh, table, read_table(spark, base, "export_lines"), day, f"{wh.root}/landing")
    return wh.read(table)


LISTINGS_REFRESH_SQL = f"""
WITH {_PARSE_CTE}
SELECT id, name, host_id, neighbourhood, room_type, minimum_nights, number_of_reviews, last_review,
  reviews_per_month, calculated_host_listings_count, availability_365, updated_date, city, column_19,
  coordinates, column_20
FROM vt WHERE column_19 = 'France' AND export_date = (SELECT max(export_date) FROM export_lines)
  AND NOT (SELECT rejected FROM verdict WHERE export_date = (SELECT max(export_date) FROM export_lines))
"""


def export_vs_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Listings gained or lost between the newest weekly snapshot and each
    accepted daily export.

    Each id carries the set of accepted exports holding it (at most one entry
    per export day), so both 'added' and 'removed' rows come from one grouping
    by id, without pairing every id with every day.
    """
    kept = (F.col("column_19") == F.lit(FRANCE)).alias("french")
    parsed = cut_lineage(_parsed(spark, base).select("export_date", "id", kept, _breaks_load().alias("broken")).distinct())
    verdicts = parsed.groupBy("export_date").agg(F.max("broken").alias("rejected"))
    accepted_days = sorted(r["export_date"] for r in verdicts.where(~F.col("rejected")).collect())
    if not accepted_days:
        return spark.createDataFrame([], "export_date date, id bigint, change string")
    listings = read_table(spark, base, "listings")
    snapshot = france(of_export(listings, latest_export_date(listings))).select("id").distinct()
    present = (
        parsed.where(F.col("french") & F.col("export_date").isin(accepted_days))
        .select("export_date", "id").distinct()
        .groupBy("id").agg(F.collect_set("export_date").alias("_days"))
    )
    joined = present.join(snapshot.withColumn("_in_base", F.lit(True)), on="id", how="full")
    all_days = F.array(*[F.lit(d) for d in accepted_days])
    in_base = F.coalesce(F.col("_in_base"), F.lit(False))
    days = F.coalesce(F.col("_days"), F.array().cast("array<date>"))
    added = joined.where(~in_base).select(F.explode(days).alias("export_date"), "id", F.lit("added").alias("change"))
    removed = joined.where(in_base).select(
        F.explode(F.array_except(all_days, days)).alias("export_date"), "id", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


EXPORT_VS_SNAPSHOT_DIFF_SQL = f"""
WITH {_PARSE_CTE},
acc AS (SELECT export_date FROM verdict WHERE NOT rejected),
d AS (SELECT DISTINCT export_date, id FROM vt WHERE column_19 = 'France' AND export_date IN (SELECT export_date FROM acc)),
b AS (SELECT DISTINCT id FROM listings WHERE column_19 = 'France' AND export_date = (SELECT max(export_date) FROM listings))
SELECT export_date, id, 'added' AS change FROM d WHERE id NOT IN (SELECT id FROM b)
UNION ALL
SELECT a.export_date, b.id, 'removed' FROM acc a, b
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.export_date = a.export_date AND d.id = b.id)
"""


# -- the export as a stream ----------------------------------------------------------


def stream_export_landing(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the raw lines into a typed history partitioned by export date,
    quarantining invalid lines; returns the history after all lines."""
    wh = warehouse or run_warehouse(spark, "stream_export_landing")
    out = f"{wh.root}/landed"
    start_landing(stream_table(spark, base, "export_lines"), out, f"{wh.root}/checkpoints/landing")
    return read_history(spark, out)


STREAM_EXPORT_LANDING_SQL = f"""
WITH {_PARSE_CTE}
SELECT export_date, id, name, host_id, neighbourhood, room_type, minimum_nights, number_of_reviews, last_review,
  reviews_per_month, calculated_host_listings_count, availability_365, updated_date, city, column_19,
  coordinates, column_20
FROM vt WHERE valid AND column_19 = 'France'
"""


def stream_listing_city_counts(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct valid France listings per export and city key, maintained while
    export lines stream in; the counts after all lines."""
    wh = warehouse or run_warehouse(spark, "stream_listing_city_counts")
    keys, counts = f"{wh.root}/keys", f"{wh.root}/counts"
    start_city_counts(stream_table(spark, base, "export_lines"), keys, counts, f"{wh.root}/checkpoints/city_counts")
    return read_counts(spark, counts).select("export_date", "city", "nb_listings")


STREAM_LISTING_CITY_COUNTS_SQL = f"""
WITH {_PARSE_CTE}
SELECT export_date, upper(city) AS city, count(DISTINCT id) AS nb_listings
FROM vt WHERE valid AND column_19 = 'France' GROUP BY 1, 2
"""
