"""The date-partitioned city mart: its history, and the jobs that write it.

Queries take ``(spark, base)`` where ``base`` holds ``monitoring`` (past
partitions of the mart) and, for the jobs, the listings, export and company
tables. Jobs write to the warehouse they are given, or else to a fresh one of their own
under the cluster's shared folder, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.operators import checks, monitoring as ops
from dailymart.operators.counts import city_mart, distinct_per_city, france, full_join_counts, latest_export_date, of_export
from dailymart.operators.merge import fold_drops
from dailymart.plans.companies import (
    _FOLD_SQL,
    _NORM_CTE,
    WITHDRAWN,
    _merge_sql,
    backfill_companies,
    companies_table,
    merge_daily_drop,
    standing_drops,
    withdrawn_table,
)
from dailymart.plans.exports import _PARSE_CTE, latest_export_line_date, refresh_listings
from dailymart.plans.mart import CITY_MONITORING_SQL
from dailymart.plans.runs import run_warehouse
from dailymart.schemas import LISTING, MONITORING, MONITORING_COLUMNS
from dailymart.session import cut_lineage
from dailymart.sinks.warehouse import Warehouse
from dailymart.sources.drops import normalise_drop
from dailymart.sources.tables import read_table

#: One row for each day the job has finished.
RUNS = T.StructType([T.StructField("outcome", T.StringType()), T.StructField("run_date", T.DateType())])


def _mart(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monitoring")


def monitoring_day_over_day(spark: SparkSession, base: str) -> DataFrame:
    """Change of each city's counts since its previous mart snapshot."""
    return ops.day_over_day(_mart(spark, base))


MONITORING_DAY_OVER_DAY_SQL = """
SELECT snapshot_date, city, lag(snapshot_date) OVER w AS prev_date,
  CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS days_since,
  nb_listings - lag(nb_listings) OVER w AS delta_listings, nb_customers - lag(nb_customers) OVER w AS delta_customers
FROM monitoring WHERE city IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY snapshot_date)
"""


def monitoring_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days with no mart partition between the first and last snapshot."""
    return ops.gaps(_mart(spark, base))


MONITORING_GAPS_SQL = """
SELECT CAST(d AS DATE) AS missing_date FROM (
  SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS d FROM monitoring)
WHERE CAST(d AS DATE) NOT IN (SELECT snapshot_date FROM monitoring)
"""


def monitoring_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """City-days whose listing count departs sharply from the trailing four weeks."""
    return ops.anomalies(_mart(spark, base))


MONITORING_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT snapshot_date, city, nb_listings, avg(nb_listings) OVER w AS trailing_mean,
    stddev_samp(nb_listings) OVER w AS trailing_stddev,
    (nb_listings - avg(nb_listings) OVER w) / stddev_samp(nb_listings) OVER w AS z, count(nb_listings) OVER w AS n
  FROM monitoring WHERE city IS NOT NULL AND nb_listings IS NOT NULL
  WINDOW w AS (PARTITION BY city ORDER BY snapshot_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE n >= 7 AND trailing_stddev > 0 AND abs(z) > 3
"""
MONITORING_ANOMALIES_SQL = (
    "SELECT snapshot_date, city, nb_listings, trailing_mean, trailing_stddev, z FROM ("
    + MONITORING_ANOMALIES_SQL
    + ")"
)


def monitoring_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Each past partition of the mart checked for broken invariants."""
    return ops.integrity(_mart(spark, base))


MONITORING_INTEGRITY_SQL = """
WITH c AS (SELECT snapshot_date, city, count(*) AS n,
             count(*) FILTER (WHERE nb_listings IS NULL AND nb_customers IS NULL) AS e,
             count(*) FILTER (WHERE nb_listings <= 0 OR nb_customers <= 0) AS np
           FROM monitoring GROUP BY 1, 2),
d AS (SELECT snapshot_date, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (WHERE city IS NULL), 0)::BIGINT AS null_city_rows,
        count(*) FILTER (WHERE city IS NOT NULL AND n > 1) AS duplicate_cities, sum(e)::BIGINT AS empty_rows,
        sum(np)::BIGINT AS non_positive,
        coalesce(sum(n) FILTER (WHERE city IS NOT NULL AND (city <> upper(city) OR city <> trim(city))), 0)::BIGINT AS unnormalized
      FROM c GROUP BY 1)
SELECT *, null_city_rows <= 2 AND duplicate_cities = 0 AND empty_rows = 0 AND non_positive = 0 AND unnormalized = 0 AS ok FROM d
"""


def monitoring_weekly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Weekly averages of the past mart per city, with a national line per week."""
    return ops.weekly_rollup(_mart(spark, base))


MONITORING_WEEKLY_ROLLUP_SQL = """
SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, city, false AS is_total,
  count(DISTINCT snapshot_date) AS n_days, avg(nb_listings) AS avg_listings, avg(nb_customers) AS avg_customers
FROM monitoring WHERE city IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('week', snapshot_date) AS DATE), NULL, true, count(*), avg(l), avg(c) FROM (
  SELECT snapshot_date, sum(coalesce(nb_listings, 0)) AS l, sum(coalesce(nb_customers, 0)) AS c
  FROM monitoring GROUP BY 1) GROUP BY 1
"""


def listings_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each city's listing count forecast for the week after the last snapshot,
    from its linear trend over the mart history, recent weeks counting most."""
    return ops.linear_forecast(_mart(spark, base))


# -- jobs writing the mart -----------------------------------------------------------


def ensure_mart(warehouse: Warehouse) -> str:
    """Create the mart namespace and the date-partitioned mart if absent."""
    return warehouse.ensure_table(warehouse.mart, "monitoring", MONITORING, partition_by="snapshot_date")


def _table_rows(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read(table).select(*MONITORING_COLUMNS)


def monitoring_partition_write(
    spark: SparkSession,
    base: str,
    snapshot_date: dt.date | None = None,
    export_date: dt.date | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the city mart of one export into one day's partition of the mart.

    Only the chosen partition is replaced (both dates default to the newest
    export), and its rows are clustered by city. Returns the whole mart afterwards:
    what the warehouse has, and the past partitions in ``monitoring`` for all other dates.
    """
    listings = read_table(spark, base, "listings")
    if export_date is None:
        export_date = latest_export_date(listings)
    if snapshot_date is None:
        snapshot_date = export_date
    wh = warehouse or run_warehouse(spark, "monitoring_partition_write")
    table = ensure_mart(wh)
    mart = city_mart(france(of_export(listings, export_date)), read_table(spark, base, "companies"))
    wh.overwrite_partition(table, mart, "snapshot_date", snapshot_date, cluster_by="city")
    written = F.broadcast(_table_rows(wh, table).select("snapshot_date").distinct())  # one row for each day
    past = _mart(spark, base).where(F.col("snapshot_date") != F.lit(snapshot_date)).join(written, "snapshot_date", "left_anti")
    return past.select(*MONITORING_COLUMNS).unionByName(_table_rows(wh, table))


MONITORING_PARTITION_WRITE_SQL = f"""
SELECT snapshot_date, city, nb_listings, nb_customers FROM monitoring
WHERE snapshot_date <> (SELECT max(export_date) FROM listings)
UNION ALL
SELECT (SELECT max(export_date) FROM listings), city, nb_listings, nb_customers FROM ({CITY_MONITORING_SQL})
"""


def load_day(warehouse: Warehouse, tables: dict, export_lines: DataFrame, norm_drops: DataFrame, day: dt.date) -> list[str]:
    """The first half of a day's run: its export and its drop. Returns what was rejected."""
    loaded = refresh_listings(warehouse, tables["listings"], export_lines, day, f"{warehouse.root}/landing")
    outcome = merge_daily_drop(warehouse, tables["companies"], norm_drops, day)
    problems = [] if loaded else ["export missing or rejected"]
    return problems + ["drop rejected"] * (outcome.found and not outcome.accepted)


def run_day(
    warehouse: Warehouse, tables: dict, export_lines: DataFrame, norm_drops: DataFrame, day: dt.date
) -> str | None:
    """One day's run against ``tables`` (listings, companies, mart).

    Refresh listings from the day's export and merge the day's drop, if there is
    one; a failure of one does not hold up the other. Only when both are good does the
    day get its mart partition, from the tables as they are now. Returns why the run
    failed, or None. A run that broke off, or one that finished, can be repeated until
    the next day's begins, and leaves what a single run leaves.
    """
    problems = load_day(warehouse, tables, export_lines, norm_drops, day)
    if problems:
        warehouse.clear_partition(tables["mart"], "snapshot_date", day)
        return ", ".join(problems)
    mart = city_mart(france(warehouse.read(tables["listings"])), warehouse.read(tables["companies"]))
    warehouse.overwrite_partition(tables["mart"], mart, "snapshot_date", day, cluster_by="city")
    return None


def _job_tables(spark: SparkSession, base: str, wh: Warehouse, norm: DataFrame, first_day: dt.date) -> dict:
    """The tables of the daily job. In a new warehouse, companies start as the table
    with every accepted drop dated before ``first_day`` merged."""
    tables = {
        "listings": wh.ensure_table(wh.raw, "listings", LISTING),
        "companies": companies_table(wh),
        "mart": ensure_mart(wh),
        "runs": wh.ensure_table(wh.mart, "daily_runs", RUNS, partition_by="run_date"),
    }
    if not tables["companies"].exists():
        earlier = checks.accepted_rows(norm.where(F.col("drop_date") < F.lit(first_day)))
        tables["companies"].replace(fold_drops(read_table(spark, base, "companies"), earlier))
    return tables


def daily_run(spark: SparkSession, base: str, day: dt.date | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """One day's run (the newest export day by default); returns the rows written
    to that day's partition, none if the run failed.

    With a lasting ``warehouse``, the run goes on from the tables that earlier
    runs left there, and its partition joins theirs.
    """
    if day is None:
        day = latest_export_line_date(spark, base)
    wh = warehouse or run_warehouse(spark, "daily_run")
    norm = normalise_drop(read_table(spark, base, "company_drops"))
    tables = _job_tables(spark, base, wh, norm, day)
    run_day(wh, tables, read_table(spark, base, "export_lines"), norm, day)
    return _table_rows(wh, tables["mart"]).where(F.col("snapshot_date") == F.lit(day))


def _export_days(lines: DataFrame) -> list[dt.date]:
    """Every calendar day from the first export to the last."""
    first, last = lines.agg(F.min("export_date"), F.max("export_date")).first()
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)] if first else []


def daily_run_catchup(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The daily job for every day of ``export_lines`` in order, on the same tables;
    returns the partitions that the runs wrote.

    Each finished day is recorded in ``daily_runs`` with its outcome, so a job that was
    interrupted goes on with the first day that has no record.
    """
    wh = warehouse or run_warehouse(spark, "daily_run_catchup")
    lines = read_table(spark, base, "export_lines")
    norm = normalise_drop(read_table(spark, base, "company_drops"))
    days = _export_days(lines)
    tables = _job_tables(spark, base, wh, norm, days[0] if days else dt.date.max)
    finished = {r["run_date"] for r in wh.read(tables["runs"]).collect()}  # one row for each day
    for day in days:
        if day not in finished:
            _record(wh, tables, day, run_day(wh, tables, lines, norm, day))
    return _table_rows(wh, tables["mart"]).where(F.col("snapshot_date").isin(days))


def _record(wh: Warehouse, tables: dict, day: dt.date, failure: str | None) -> None:
    outcome = wh.spark.createDataFrame([(failure or "ok",)], "outcome string")
    wh.overwrite_partition(tables["runs"], outcome, "run_date", day)


def daily_run_retries(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The daily job for every day of ``export_lines``, each day run three times: the first run breaks
    off before the mart is written, the second completes, the third repeats the day.

    Returns the companies table, which is as one run of each day leaves it.
    """
    wh = warehouse or run_warehouse(spark, "daily_run_retries")
    lines = read_table(spark, base, "export_lines")
    norm = normalise_drop(read_table(spark, base, "company_drops"))
    days = _export_days(lines)
    tables = _job_tables(spark, base, wh, norm, days[0] if days else dt.date.max)
    for day in days:
        load_day(wh, tables, lines, norm, day)
        for _ in range(2):
            _record(wh, tables, day, run_day(wh, tables, lines, norm, day))
    return tables["companies"].read()


DAILY_RUN_RETRIES_SQL = f"""
WITH {_NORM_CTE} {_FOLD_SQL.format(where="WHERE drop_date <= (SELECT max(export_date) FROM export_lines)")}
"""


DAILY_RUN_CATCHUP_SQL = f"""
WITH {_NORM_CTE}, {_PARSE_CTE},
days AS (SELECT CAST(unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY)) AS DATE) AS d FROM export_lines),
good AS (SELECT d FROM days WHERE (SELECT NOT rejected FROM verdict WHERE export_date = d)
         AND NOT EXISTS (SELECT 1 FROM status WHERE file_name = strftime(d, '%Y-%m-%d') || '.csv' AND violating_rows > 0)),
ver AS (SELECT id, DATE '0001-01-01' AS vf, upper(city) AS city FROM companies
      UNION ALL SELECT id, drop_date, upper(city) FROM accepted),
then_cur AS (SELECT d, id, arg_max({{'c': city}}, vf) AS s FROM good JOIN ver ON vf <= d GROUP BY 1, 2),
cust AS (SELECT d, s.c AS city, count(DISTINCT id) AS nb_customers FROM then_cur GROUP BY 1, 2),
list AS (SELECT export_date AS d, upper(city) AS city, count(DISTINCT id) AS nb_listings FROM vt
      WHERE column_19 = 'France' AND export_date IN (SELECT d FROM good) GROUP BY 1, 2)
SELECT coalesce(list.d, cust.d) AS snapshot_date, coalesce(list.city, cust.city) AS city, nb_listings, nb_customers
FROM list FULL JOIN cust ON list.d = cust.d AND list.city = cust.city
"""


DAILY_RUN_SQL = f"""
WITH {_NORM_CTE}, {_PARSE_CTE},
before AS ({_FOLD_SQL.format(where="WHERE drop_date < DATE '2024-03-31'")}),
after AS ({_merge_sql('2024-03-31', 'before')}),
ok AS (SELECT NOT (SELECT rejected FROM verdict WHERE export_date = DATE '2024-03-31')
          AND NOT EXISTS (SELECT 1 FROM status WHERE file_name = '2024-03-31.csv' AND violating_rows > 0) AS ok),
l AS (SELECT upper(city) AS city, count(DISTINCT id) AS nb_listings FROM vt
      WHERE export_date = DATE '2024-03-31' AND column_19 = 'France' GROUP BY 1),
k AS (SELECT upper(city) AS city, count(DISTINCT id) AS nb_customers FROM after GROUP BY 1)
SELECT DATE '2024-03-31' AS snapshot_date, coalesce(l.city, k.city) AS city, nb_listings, nb_customers
FROM l FULL JOIN k ON l.city = k.city WHERE (SELECT ok FROM ok)
"""


def backfill_monitoring(
    spark: SparkSession, base: str, warehouse: Warehouse | None = None, since: dt.date | None = None
) -> DataFrame:
    """Rebuild one mart snapshot per weekly export (from ``since`` on), each counting
    companies as they stood on that date, and overwrite those partitions of the mart.

    Withdrawn drops don't count. Returns the rebuilt rows. Partitions of other dates are left untouched; one whose
    rebuilt result is empty is cleared.
    """
    wh = warehouse or run_warehouse(spark, "backfill_monitoring")
    listings = read_table(spark, base, "listings")
    if since is not None:
        listings = listings.where(F.col("export_date") >= F.lit(since))
    accepted = checks.accepted_rows(standing_drops(wh, normalise_drop(read_table(spark, base, "company_drops"))))
    dates = listings.select(F.col("export_date").alias("snapshot_date")).distinct()
    customers = ops.customers_per_city_over_time(read_table(spark, base, "companies"), accepted, dates)
    listed = distinct_per_city(france(listings), "nb_listings", by=("export_date",)).withColumnRenamed(
        "export_date", "snapshot_date"
    )
    rebuilt = full_join_counts(listed, customers, by=("snapshot_date",))
    table = ensure_mart(wh)
    rebuilt = cut_lineage(rebuilt)
    wh.overwrite_partitions(table, rebuilt, "snapshot_date", cluster_by="city")
    for row in dates.join(rebuilt, "snapshot_date", "left_anti").collect():  # at most one row for each export
        wh.clear_partition(table, "snapshot_date", row["snapshot_date"])
    return _table_rows(wh, table).join(F.broadcast(dates), "snapshot_date", "left_semi")


BACKFILL_MONITORING_SQL = f"""
WITH {_NORM_CTE},
e AS (SELECT DISTINCT export_date AS e FROM listings),
v AS (SELECT id, CAST(NULL AS DATE) AS vf, upper(city) AS city FROM companies
      UNION ALL SELECT id, drop_date, upper(city) FROM accepted),
cur AS (SELECT e.e, v.id, arg_max({{'c': v.city}}, coalesce(v.vf, DATE '0001-01-01')) AS s
        FROM e JOIN v ON v.vf IS NULL OR v.vf <= e.e GROUP BY e.e, v.id),
k AS (SELECT e, s.c AS city, count(DISTINCT id) AS nb_customers FROM cur GROUP BY 1, 2),
l AS (SELECT export_date AS e, upper(city) AS city, count(DISTINCT id) AS nb_listings FROM listings
      WHERE column_19 = 'France' GROUP BY 1, 2)
SELECT coalesce(l.e, k.e) AS snapshot_date, coalesce(l.city, k.city) AS city, nb_listings, nb_customers
FROM l FULL JOIN k ON l.e = k.e AND l.city = k.city
"""


def drop_withdrawal(spark: SparkSession, base: str, day: dt.date | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Take an accepted drop that proved wrong back out of companies and of the marts built since.

    ``day`` is the drop's date; by default, that of the accepted drop with the most rows. Returns the
    companies table as if the drop had never arrived: only companies in it are worked out
    again, from the starting table and the other drops. Partitions of the mart from that day on are
    rebuilt, and the drop stays out of later rebuilds. Withdrawing it again changes nothing.
    """
    wh = warehouse or run_warehouse(spark, "drop_withdrawal")
    norm = normalise_drop(read_table(spark, base, "company_drops"))
    status = checks.drop_batch_status(norm).where("accepted")
    if day is None:
        day = status.agg(F.max_by("drop_date", F.struct("n_rows", "drop_date"))).first()[0]
    companies, mart = companies_table(wh), ensure_mart(wh)
    if not companies.exists():
        backfill_companies(spark, base, wh)
    if wh.read(mart).isEmpty():
        backfill_monitoring(spark, base, wh)

    name = f"{day:%Y-%m-%d}.csv"
    withdrawn = withdrawn_table(wh)
    wh.replace_table(withdrawn, wh.read(withdrawn).unionByName(spark.createDataFrame([(name,)], WITHDRAWN)).distinct())
    brought = checks.accepted_rows(norm.where(F.col("file_name") == name)).select("id")
    rest = checks.accepted_rows(standing_drops(wh, norm)).join(brought, "id", "left_semi")
    start = read_table(spark, base, "companies").join(brought, "id", "left_semi")
    companies.merge(brought, lambda present, ids: present.join(ids, "id", "left_anti").unionByName(fold_drops(start, rest)))
    backfill_monitoring(spark, base, wh, since=day)
    return companies.read()


DROP_WITHDRAWAL_SQL = f"""
WITH {_NORM_CTE} {_FOLD_SQL.format(where="""
  WHERE drop_date <> (SELECT drop_date FROM status WHERE violating_rows = 0 ORDER BY n_rows DESC, drop_date DESC LIMIT 1)""")}
"""
