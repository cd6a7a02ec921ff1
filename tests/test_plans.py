"""The physical plans keep their shape: pruned and filtered scans, no Python in
the hot path, broadcast merges for measured change sets, pruned partitions."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from dailymart.operators.listings import host_portfolios
from dailymart.operators.merge import upsert
from dailymart.plans import listings, mart
from dailymart.plans.monitoring import ensure_mart
from dailymart.plans.runs import run_warehouse
from dailymart.schemas import COMPANIES


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_mart_scan_is_pruned_and_filtered(spark, sf001):
    text = plan(mart.city_monitoring(spark, sf001))
    assert "EqualTo(column_19,France)" in text
    assert "EqualTo(export_date," in text
    assert "ReadSchema: struct<id:bigint,city:string,column_19:string,export_date:date>" in text
    assert "ReadSchema: struct<id:bigint,city:string>" in text
    assert "Python" not in text


def test_listing_reports_stay_in_the_jvm(spark, sf001):
    for query in (listings.review_activity_by_city, listings.host_portfolios, listings.listing_snapshot_changes,
                  listings.export_attribute_profile):
        assert "Python" not in plan(query(spark, sf001)), query.__name__


def test_host_portfolios_shuffle_each_row_once(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, 7, 1, "Nice", "room", 2), (day, 7, 1, "NICE", None, None), (day, 7, 2, "Lyon", "flat", 3), (day, None, None, None, None, None)]
    schema = "export_date date, host_id bigint, id bigint, city string, room_type string, calculated_host_listings_count bigint"
    found = host_portfolios(spark.createDataFrame(rows, schema))
    tree = plan(found).split("\n\n")[0]
    assert "Expand" not in tree and tree.count("Exchange") == 1
    assert set(map(tuple, found.collect())) == {(day, 7, 2, 2, 2, 3), (day, None, 0, 0, 0, None)}


def test_merges_are_one_full_join(spark):
    target = spark.createDataFrame([(1, "a", "Paris", "75001", dt.date(2024, 1, 1), None)], COMPANIES)
    staged = spark.createDataFrame([(1, "b", None, "75002")], "id bigint, address string, city string, zip string")
    text = plan(upsert(target, staged, dt.date(2024, 3, 1)))
    assert "FullOuter" in text and "Broadcast" not in text


def test_mart_reads_prune_partitions(spark):
    wh = run_warehouse(spark, "plan-partitions")
    table = ensure_mart(wh)
    rows = spark.createDataFrame([("A", 1, None)], "city string, nb_listings bigint, nb_customers bigint")
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2)):
        wh.overwrite_partition(table, rows, "snapshot_date", day, cluster_by="city")
    text = plan(wh.read(table).where(F.col("snapshot_date") == F.lit(dt.date(2024, 1, 2))))
    assert "PartitionFilters: [isnotnull(snapshot_date" in text and "2024-01-02" in text
