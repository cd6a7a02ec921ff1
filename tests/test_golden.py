"""Hand-worked three-day run over invented listings and drops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dailymart.operators import checks
from dailymart.operators.merge import fold_drops, upsert
from dailymart.plans.companies import companies_table, merge_daily_drop
from dailymart.plans.monitoring import ensure_mart, run_day
from dailymart.plans.runs import run_warehouse
from dailymart.schemas import COMPANIES, LISTING
from dailymart.sources.drops import normalise_drop, parse_drop_bodies, read_daily_drop, read_drops, records_of
from tests.compare import spark_rows

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)

# Invented export lines, the same on every day.
EXPORT = [
    '{"id":1,"host_id":10,"city":"Paris","column_19":"France","coordinates":{"lon":2.35,"lat":48.85},"extra":1}',
    '{"id":1,"host_id":10,"city":"paris","column_19":"France"}',
    '{"id":2,"host_id":11,"city":"PARIS","column_19":"France","last_review":"2020-01-05"}',
    '{"id":3,"host_id":12,"city":"Lyon","column_19":"France"}',
    '{"id":4,"host_id":12,"city":null,"column_19":"France"}',
    '{"id":5,"host_id":13,"city":"Madrid","column_19":"Spain"}',
]
# Invented daily drops; there is no file for the second day.
DROP1 = 'id,address,city,zip,created_at\n7000000001,1 Rue A,Paris,75001,2024-03-01\n7000000002,"ZA Nord,\n2 Rue B",Nice,06000,2024-03-01\n7000000003,3 Rue C,,69001 ,2024-03-01\n'
DROP3 = "id,address,city,zip,created_at\n7000000002,9 Rue D,,06100,2024-03-03\n7000000004,4 Rue E,PARIS,75002,2024-03-03\n7000000005,5 Rue F,Orléans,45000,2024-03-03\n"

FINAL = [
    (7000000001, "1 Rue A", "Paris", "75001", D1, None),
    (7000000002, "9 Rue D", None, "06100", D1, D3),
    (7000000003, "3 Rue C", None, "69001 ", D1, None),
    (7000000004, "4 Rue E", "PARIS", "75002", D3, None),
    (7000000005, "5 Rue F", "Orléans", "45000", D3, None),
]
MART_D1 = {("PARIS", 2, 1), ("LYON", 1, None), ("NICE", None, 1), (None, 1, None), (None, None, 1)}
MART_D3 = {("PARIS", 2, 2), ("LYON", 1, None), ("ORLÉANS", None, 1), (None, 1, None), (None, None, 2)}


@pytest.fixture()
def drops_dir(scratch):
    folder = os.path.join(scratch, "drops")
    os.makedirs(folder)
    for name, body in (("2024-03-01.csv", DROP1), ("2024-03-03.csv", DROP3)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    return folder


def _export_lines(spark):
    rows = [(d, line) for d in (D1, D2, D3) for line in EXPORT]
    return spark.createDataFrame(rows, "export_date date, line string")


def test_three_day_run(spark, drops_dir):
    wh = run_warehouse(spark, "golden")
    tables = {
        "listings": wh.ensure_table(wh.raw, "listings", LISTING),
        "companies": companies_table(wh),
        "mart": ensure_mart(wh),
    }
    norm = normalise_drop(read_drops(spark, drops_dir))
    marts = {}
    for day in (D1, D2, D3):
        assert run_day(wh, tables, _export_lines(spark), norm, day) is None
        rows = wh.read(tables["mart"]).where(F.col("snapshot_date") == F.lit(day))
        marts[day] = {tuple(r) for r in rows.select("city", "nb_listings", "nb_customers").collect()}
    assert marts[D1] == MART_D1 and marts[D2] == MART_D1 and marts[D3] == MART_D3
    assert sorted(spark_rows(wh.read(tables["companies"]))) == FINAL
    # Running the third day again changes neither its mart nor the companies.
    assert run_day(wh, tables, _export_lines(spark), norm, D3) is None
    rows = wh.read(tables["mart"]).where(F.col("snapshot_date") == F.lit(D3))
    assert {tuple(r) for r in rows.select("city", "nb_listings", "nb_customers").collect()} == MART_D3
    assert sorted(spark_rows(wh.read(tables["companies"]))) == FINAL


def test_replaying_a_drop_through_the_merge_sets_updated_at(spark, drops_dir):
    norm = normalise_drop(read_drops(spark, drops_dir))
    start = spark.createDataFrame([], COMPANIES)
    staged = lambda d: norm.where(F.col("drop_date") == F.lit(d)).select("id", "address", "city", "zip")
    once = upsert(upsert(start, staged(D1), D1), staged(D3), D3)
    assert sorted(spark_rows(once)) == FINAL
    again = sorted(spark_rows(upsert(once, staged(D3), D3)))
    assert [r[5] for r in again] == [None, D3, None, D3, D3]


def test_fold_is_order_free_and_replay_safe(spark, drops_dir):
    norm = normalise_drop(read_drops(spark, drops_dir))
    accepted = checks.accepted_rows(norm)
    start = spark.createDataFrame([], COMPANIES)
    folded = sorted(spark_rows(fold_drops(start, accepted)))
    assert folded == FINAL
    assert sorted(spark_rows(fold_drops(start, accepted.unionByName(accepted)))) == FINAL
    assert sorted(spark_rows(fold_drops(start, accepted))) == FINAL


def test_reader_keeps_padding_quotes_and_text_zip(spark, drops_dir):
    day1 = read_daily_drop(spark, drops_dir, D1)
    rows = sorted(spark_rows(day1.drop("file_name")))
    assert rows[1] == ("7000000002", "ZA Nord,\n2 Rue B", "Nice", "06000", "2024-03-01")
    assert rows[2][3] == "69001 "
    assert read_daily_drop(spark, drops_dir, D2) is None


def test_rejected_drop_leaves_the_table_unchanged(spark, scratch):
    wh = run_warehouse(spark, "golden-reject")
    table = companies_table(wh)
    table.replace(spark.createDataFrame(FINAL, COMPANIES))
    # Invented bad drops: an id twice, a short date, an empty id, a non-integer id.
    for body in (
        "id,address,city,zip,created_at\n1,a,b,c,2024-03-05\n1,a,b,c,2024-03-05\n",
        "id,address,city,zip,created_at\n1,a,b,c,2024-3-5\n",
        "id,address,city,zip,created_at\n,a,b,c,2024-03-05\n",
        "id,address,city,zip,created_at\nabc,a,b,c,2024-03-05\n",
    ):
        raw = spark.createDataFrame([("2024-03-05.csv", body, None)], "file_name string, body string, landed_at timestamp_ntz")
        norm = normalise_drop(records_of(parse_drop_bodies(raw)))
        outcome = merge_daily_drop(wh, table, norm, dt.date(2024, 3, 5))
        assert outcome.found and not outcome.accepted
        assert sorted(spark_rows(wh.read(table))) == FINAL


def test_partition_write_replaces_only_its_day(spark):
    wh = run_warehouse(spark, "golden-partitions")
    table = ensure_mart(wh)
    rows = lambda day, cities: spark.createDataFrame([(c, 1, None) for c in cities], "city string, nb_listings bigint, nb_customers bigint")
    wh.overwrite_partition(table, rows(D1, ["A", "B"]), "snapshot_date", D1, cluster_by="city")
    wh.overwrite_partition(table, rows(D2, ["C"]), "snapshot_date", D2, cluster_by="city")
    wh.overwrite_partition(table, rows(D2, ["D"]), "snapshot_date", D2, cluster_by="city")
    wh.overwrite_partition(table, rows(D1, []), "snapshot_date", D1, cluster_by="city")
    got = sorted((r["snapshot_date"], r["city"]) for r in wh.read(table).collect())
    assert got == [(D2, "D")]


def test_drops_are_read_by_each_files_own_header(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    os.makedirs(folder)
    # Invented drops: columns in another order and an extra one, two columns that differ in case, a missing column.
    bodies = {
        "2024-03-05": "created_at,id,city,zip,address,source\n2024-03-05,7,Lyon,69001,1 Rue A,portal\n",
        "2024-03-06": "\ufeffid,City,city,address,zip,created_at\r\n8,old,Nice,\"2, Rue B\",,2024-03-06\r\n",
        "2024-03-07": "id,city\n9,Brest\n",
    }
    for day, body in bodies.items():
        with open(os.path.join(folder, f"{day}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    row = read_daily_drop(spark, folder, dt.date(2024, 3, 5)).first()
    assert tuple(row) == ("2024-03-05.csv", "7", "1 Rue A", "Lyon", "69001", "2024-03-05")
    rows = sorted(map(tuple, read_drops(spark, folder, end=dt.date(2024, 3, 6)).collect()))
    assert rows == [tuple(row), ("2024-03-06.csv", "8", "2, Rue B", "Nice", None, "2024-03-06")]
    with pytest.raises(ValueError, match="2024-03-07"):
        read_drops(spark, folder)


def test_missing_drop_folder_is_an_error(spark, scratch):
    with pytest.raises(Exception) as info:
        read_daily_drop(spark, os.path.join(scratch, "no-such-bucket"), D1)
    assert "PATH_NOT_FOUND" in str(info.value)
