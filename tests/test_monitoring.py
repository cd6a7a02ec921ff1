import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dailymart.operators import monitoring as ops
from dailymart.plans import companies, monitoring
from dailymart.plans.runs import lasting_warehouse
from dailymart.sinks.warehouse import KEPT_VERSIONS, Warehouse
from dailymart.sources.tables import read_table
from tests.compare import assert_same, spark_rows

ORACLES = [
    (monitoring.monitoring_day_over_day, monitoring.MONITORING_DAY_OVER_DAY_SQL),
    (monitoring.monitoring_gaps, monitoring.MONITORING_GAPS_SQL),
    (monitoring.monitoring_anomalies, monitoring.MONITORING_ANOMALIES_SQL),
    (monitoring.monitoring_integrity, monitoring.MONITORING_INTEGRITY_SQL),
    (monitoring.monitoring_weekly_rollup, monitoring.MONITORING_WEEKLY_ROLLUP_SQL),
    (monitoring.monitoring_partition_write, monitoring.MONITORING_PARTITION_WRITE_SQL),
    (monitoring.daily_run, monitoring.DAILY_RUN_SQL),
    (monitoring.daily_run_catchup, monitoring.DAILY_RUN_CATCHUP_SQL),
    (monitoring.daily_run_retries, monitoring.DAILY_RUN_RETRIES_SQL),
    (monitoring.drop_withdrawal, monitoring.DROP_WITHDRAWAL_SQL),
    (monitoring.backfill_monitoring, monitoring.BACKFILL_MONITORING_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_oracle(spark, sf001, odd, query, sql):
    for base in (sf001, odd):
        assert_same(query(spark, base), sql, base)


def test_forecast_extends_a_linear_series(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), "LYON", 100 + 2 * i, 5) for i in range(30)]
    rows += [(start + dt.timedelta(days=29), "NICE", 40, None)]
    df = spark.createDataFrame(rows, "snapshot_date date, city string, nb_listings bigint, nb_customers bigint")
    got = {r["city"]: r for r in ops.linear_forecast(df).collect()}
    assert got["LYON"]["forecast_date"] == start + dt.timedelta(days=36)
    assert abs(got["LYON"]["forecast_nb_listings"] - (100 + 2 * 36)) < 1e-6
    assert abs(got["LYON"]["slope_per_day"] - 2.0) < 1e-9
    assert got["NICE"]["forecast_nb_listings"] == 40.0


def test_daily_run_of_a_rejected_export_writes_nothing(spark, sf001):
    rejected_day = dt.date(2024, 3, 30)
    assert monitoring.daily_run(spark, sf001, rejected_day).count() == 0


def test_forecast_covers_cities_that_fell_silent(spark, tiny):
    day = dt.date(2023, 7, 1)
    rows = [(day, "OLD", 7, None), (day + dt.timedelta(days=400), "NEW", 9, None)]
    df = spark.createDataFrame(rows, "snapshot_date date, city string, nb_listings bigint, nb_customers bigint")
    assert {r["city"]: r["forecast_nb_listings"] for r in ops.linear_forecast(df).collect()} == {"OLD": 7.0, "NEW": 9.0}
    mart = read_table(spark, tiny, "monitoring").where("city IS NOT NULL AND nb_listings IS NOT NULL")
    assert monitoring.listings_forecast(spark, tiny).count() == mart.select("city").distinct().count()


def test_days_in_a_row_go_on_from_the_same_tables(spark, sf001, scratch):
    def session():
        """The warehouse as a new session finds it: files are there, the catalog is empty."""
        wh = lasting_warehouse(spark, f"{scratch}/lasting")
        for db in filter(spark.catalog.databaseExists, (wh.raw, wh.mart)):
            for table in spark.catalog.listTables(db):
                spark.sql(f"DROP TABLE {db}.{table.name}")
        return wh

    days = [dt.date(2024, 3, 29), dt.date(2024, 3, 31)]
    first, second = (spark_rows(monitoring.daily_run(spark, sf001, day, session())) for day in days)
    wh = session()
    mart = spark_rows(wh.read(monitoring.ensure_mart(wh)))
    assert first and second and sorted(map(str, mart)) == sorted(str((*r[1:], r[0])) for r in first + second)
    caught_up = sorted(map(str, spark_rows(monitoring.daily_run_catchup(spark, sf001, session()))))
    wh = session()
    runs = wh.ensure_table(wh.mart, "daily_runs", monitoring.RUNS, partition_by="run_date")
    assert {r["run_date"].day: r["outcome"] for r in wh.read(runs).collect()}.keys() == {29, 30, 31}
    assert sorted(map(str, spark_rows(monitoring.daily_run_catchup(spark, sf001, wh)))) == caught_up


def test_a_rebuilt_date_without_rows_is_cleared(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", raw="raw_clear", mart="mart_clear")
    table = monitoring.ensure_mart(wh)
    rows = spark.createDataFrame([("A", 1, None)], "city string, nb_listings bigint, nb_customers bigint")
    day = dt.date(2024, 1, 1)
    wh.overwrite_partition(table, rows, "snapshot_date", day)
    wh.clear_partition(table, "snapshot_date", day)
    assert wh.read(table).count() == 0


def test_a_withdrawn_drop_stays_out_and_earlier_partitions_stay(spark, tiny, scratch):
    wh = lasting_warehouse(spark, f"{scratch}/lasting")
    day = dt.date(2024, 2, 12)
    accepted = companies.drop_batch_status(spark, tiny).where("accepted").select("drop_date").collect()
    day = min(r[0] for r in accepted if r[0] >= day)
    monitoring.backfill_monitoring(spark, tiny, wh)
    folder = f"{wh.root}/{wh.mart}/monitoring"
    dates = [d for d in os.listdir(folder) if d.startswith("snapshot_date=")]
    before = {d: sorted(os.listdir(f"{folder}/{d}")) for d in dates}
    first = sorted(map(str, spark_rows(monitoring.drop_withdrawal(spark, tiny, day, wh))))
    after = {d: sorted(os.listdir(f"{folder}/{d}")) for d in dates}
    assert {d for d in before if after[d] != before[d]} == {d for d in before if d >= f"snapshot_date={day}"}
    assert sorted(map(str, spark_rows(monitoring.drop_withdrawal(spark, tiny, day, wh)))) == first
    assert sorted(map(str, spark_rows(companies.backfill_companies(spark, tiny, wh)))) == first


def test_a_large_partition_is_written_in_ranges(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", raw="raw_ranges", mart="mart_ranges")
    table = monitoring.ensure_mart(wh)
    rows = spark.range(20_000).selectExpr("lpad(id, 6, '0') AS city", "id AS nb_listings", "id AS nb_customers", "DATE'2024-01-01' AS snapshot_date")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.overwrite_partitions(table, rows, "snapshot_date", cluster_by="city")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = wh.read(table).groupBy(F.input_file_name()).agg(F.min("city").alias("low"), F.max("city").alias("high")).orderBy("low").collect()
    assert len(files) > 4 and all(a["high"] < b["low"] for a, b in zip(files, files[1:]))


def test_many_runs_leave_few_versions(spark, scratch):
    for n in range(10):
        wh = lasting_warehouse(spark, f"{scratch}/lasting")
        table = wh.ensure_table(wh.raw, "numbers", monitoring.RUNS)
        reader = wh.read(table)
        wh.replace_table(table, spark.createDataFrame([(str(n), None)], monitoring.RUNS))
        assert [r["outcome"] for r in reader.collect()] == ([str(n - 1)] if n else [])  # began before, still finishes
    versions = [d for d in os.listdir(f"{wh.root}/{wh.raw}/numbers") if d.startswith("v-")]
    assert len(versions) <= KEPT_VERSIONS
