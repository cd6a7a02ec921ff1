import csv
import datetime as dt
import io
import os
import time
from collections import Counter

from dailymart.plans import drop_files
from dailymart.plans.runs import lasting_warehouse, run_warehouse
from dailymart.sinks.warehouse import Warehouse
from dailymart.sources.tables import read_table
from dailymart.streaming.drops import prepare_drop_stream, read_arrivals, read_log, run_drop_stream
from dailymart.functions.text import NULL_MARKERS
from tests.compare import spark_rows

HEADER = "id,address,city,zip,created_at"


def _clean(v, zip_field=False):
    if v is None:
        return None
    if zip_field:
        return None if v == "" else v
    return None if v in NULL_MARKERS else v


def _accept(file_name, body):
    """Brute-force verdict and typed rows of one CSV file, by the load rules."""
    text = body[1:] if body.startswith("\ufeff") else body
    if text.split("\n", 1)[0] != HEADER:
        return None
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
    day = file_name[:-4]
    out, seen = [], set()
    for r in rows:
        r = r + [None] * (5 - len(r))
        ident = _clean(r[0])
        if ident is None:
            return None
        try:
            value = int(ident.strip())
        except ValueError:
            return None
        if value in seen or _clean(r[4]) != day:
            return None
        seen.add(value)
        out.append((value, _clean(r[1]), _clean(r[2]), _clean(r[3], True)))
    return dt.date.fromisoformat(day), out


def _replay(start_rows, files):
    table = {r[0]: list(r) for r in start_rows}
    accepted = {}
    for name, body in files:
        verdict = _accept(name, body)
        if verdict is not None:
            accepted[name] = verdict
    for name in sorted(accepted):
        day, rows = accepted[name]
        for ident, address, city, zip_ in rows:
            if ident in table:
                table[ident][1:4] = [address, city, zip_]
                table[ident][5] = day
            else:
                table[ident] = [ident, address, city, zip_, day, None]
    return sorted(tuple(v) for v in table.values())


def test_stream_upsert_equals_replay_in_date_order(spark, sf001, odd):
    for base in (sf001, odd):
        start = drop_files._companies_before_stream(spark, base)
        files = [(r["file_name"], r["body"]) for r in read_table(spark, base, "drop_files").collect()]
        expected = _replay(spark_rows(start), files)
        got = sorted(spark_rows(drop_files.stream_company_upsert(spark, base)))
        assert got == expected


def test_stream_counts_sum_to_companies(spark, sf001):
    counts = drop_files.stream_city_customer_counts(spark, sf001)
    companies = drop_files.stream_company_upsert(spark, sf001)
    assert counts.groupBy().sum("nb_customers").first()[0] == companies.count()


def _land(folder, name, body, landed):
    path = os.path.join(folder, landed.strftime("%Y%m%dT%H%M%S"), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(body)
    stamp = time.mktime(landed.timetuple())
    os.utime(path, (stamp, stamp))


def test_restart_neither_skips_nor_reapplies(spark, scratch):
    # Invented drops: a good file, a rejected one, then a late earlier-dated file and a re-landing.
    start = spark.createDataFrame(
        [(1, "1 Rue A", "Paris", "75001", dt.date(2023, 5, 1), None)],
        "id bigint, address string, city string, zip string, created_at date, updated_at date",
    )
    landing = os.path.join(scratch, "landing")
    d5 = HEADER + "\n1,9 Rue B,Lyon,69001,2024-04-05\n2,2 Rue C,,06000,2024-04-05\n"
    bad = HEADER + "\n3,3 Rue D,Nice,06000,2024-4-6\n"
    d3 = HEADER + "\n1,8 Rue E,Nantes,44000,2024-04-03\n4,4 Rue F,Brest,29200,2024-04-03\n"
    _land(landing, "2024-04-05.csv", d5, dt.datetime(2024, 4, 5, 9))
    _land(landing, "2024-04-06.csv", bad, dt.datetime(2024, 4, 6, 9))
    wh = run_warehouse(spark, "restart-test")
    checkpoint = os.path.join(scratch, "checkpoint")
    tables = prepare_drop_stream(wh, start, with_counts=True, quarantine=True)
    run_drop_stream(read_arrivals(spark, landing), tables, checkpoint)
    first = sorted(spark_rows(tables.companies()))
    assert first == [
        (1, "9 Rue B", "Lyon", "69001", dt.date(2023, 5, 1), dt.date(2024, 4, 5)),
        (2, "2 Rue C", None, "06000", dt.date(2024, 4, 5), None),
    ]
    _land(landing, "2024-04-03.csv", d3, dt.datetime(2024, 4, 7, 9))
    _land(landing, "2024-04-05.csv", d5, dt.datetime(2024, 4, 8, 9))
    tables = prepare_drop_stream(wh, start, with_counts=True, quarantine=True)
    run_drop_stream(read_arrivals(spark, landing), tables, checkpoint)
    final = sorted(spark_rows(tables.companies()))
    expected = _replay(spark_rows(start), [("2024-04-05.csv", d5), ("2024-04-06.csv", bad), ("2024-04-03.csv", d3), ("2024-04-05.csv", d5)])
    assert final == expected
    log = read_log(spark, tables.arrivals_dir)
    assert log.count() == 4
    assert [r["reason"] for r in log.where("NOT accepted").collect()] == ["wrong_date"]
    assert sorted(spark_rows(tables.counts.read()), key=str) == sorted(Counter(r[2] and r[2].upper() for r in expected).items(), key=str)
    copies = [os.path.join(d, f) for d, _, fs in os.walk(tables.quarantine_dir) for f in fs if f.endswith(".csv")]
    assert len(copies) == 1 and open(copies[0], encoding="utf-8").read() == bad


def test_export_streams_restart_without_duplicates(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from dailymart.sources.export import parse_export_lines
    from dailymart.streaming.exports import read_counts, read_history, read_quarantine, start_city_counts, start_landing

    lines = read_table(spark, sf001, "export_lines")
    days = sorted(r[0] for r in lines.select("export_date").distinct().collect())
    landing = os.path.join(scratch, "export_lines")
    out = {name: os.path.join(scratch, name) for name in ("landed", "keys", "counts", "ckpt_a", "ckpt_b")}

    def run():
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        start_landing(stream, out["landed"], out["ckpt_a"])
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        start_city_counts(stream, out["keys"], out["counts"], out["ckpt_b"])

    lines.where(F.col("export_date") == F.lit(days[0])).write.parquet(os.path.join(landing, "part=1"))
    run()
    for i, day in enumerate(days[1:], start=2):
        lines.where(F.col("export_date") == F.lit(day)).write.parquet(os.path.join(landing, f"part={i}"))
    # The first day's lines land a second time, as a replayed file.
    lines.where(F.col("export_date") == F.lit(days[0])).write.parquet(os.path.join(landing, "part=9"))
    run()
    parsed = parse_export_lines(lines)
    good = parsed.where("valid AND column_19 = 'France'")
    history = read_history(spark, out["landed"])
    expected_rows = good.count() + good.where(F.col("export_date") == F.lit(days[0])).count()
    assert history.count() == expected_rows
    bad = parsed.where("NOT valid")
    quarantine = read_quarantine(spark, out["landed"])
    assert quarantine.count() == bad.count() + bad.where(F.col("export_date") == F.lit(days[0])).count()
    assert quarantine.where("reason IS NULL OR line IS NULL").count() == 0
    expected = {
        (r[0], r[1], r[2])
        for r in good.groupBy("export_date", F.upper("city").alias("city")).agg(F.count_distinct("id")).collect()
    }
    got = {(r["export_date"], r["city"], r["nb_listings"]) for r in read_counts(spark, out["counts"]).collect()}
    assert got == expected


def test_rejections_are_set_aside_on_any_path_and_later_files_go_on(spark, scratch):
    # Invented drops, one for each reason; the first has a field longer than a CSV reader's usual limit.
    good = HEADER + "\n7,7 Rue G,Lyon,69001,2024-04-{:02}\n"
    bodies = {
        1: HEADER + '\n1,"' + "x" * 200_000,
        2: "id,address,city,zip\n",
        3: HEADER + "\n,a,b,c,2024-04-03\n",
        4: HEADER + "\nabc,a,b,c,2024-04-04\n",
        5: HEADER + "\n5,a,b,c,2024-04-05\n5,a,b,c,2024-04-05\n",
        6: HEADER + "\n6,a,b,c,2024-04-07\n",
        7: good.format(7),
    }
    landed = dt.datetime(2024, 5, 1)
    rows = [(f"2024-04-{n:02}.csv", body, landed + dt.timedelta(hours=n)) for n, body in bodies.items()]
    landing = os.path.join(scratch, "arrivals")
    spark.createDataFrame(rows, "file_name string, body string, landed_at timestamp_ntz").write.parquet(landing)
    wh = Warehouse(spark, f"file:{scratch}/warehouse", raw="raw_paths", mart="mart_paths")
    start = spark.createDataFrame([], "id bigint, address string, city string, zip string, created_at date, updated_at date")
    tables = prepare_drop_stream(wh, start, with_counts=True, quarantine=True)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    run_drop_stream(stream, tables, f"file:{scratch}/checkpoint")
    log = {r["file_name"][8:10]: r["reason"] for r in read_log(spark, tables.arrivals_dir).collect()}
    assert log == {"01": "wrong_date", "02": "header", "03": "required", "04": "not_integer", "05": "duplicate", "06": "wrong_date", "07": None}
    assert spark_rows(tables.counts.read()) == [("LYON", 1)]
    folder = os.path.join(scratch, "warehouse", "stream", "quarantine")
    copies = {f[8:10]: open(os.path.join(d, f), encoding="utf-8", newline="").read() for d, _, fs in os.walk(folder) for f in fs if f.endswith(".csv")}
    assert copies == {f"{n:02}": bodies[n] for n in range(1, 7)}


def test_a_landing_that_keeps_nothing_has_no_rows(spark, scratch):
    from dailymart.streaming.exports import read_history, start_landing

    # Invented line: valid, but of a country that the history leaves out.
    lines = spark.createDataFrame([(dt.date(2024, 4, 1), '{"id":1,"host_id":2,"column_19":"Spain"}')], "export_date date, line string")
    lines.write.parquet(f"{scratch}/lines")
    start_landing(spark.readStream.schema(lines.schema).parquet(f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert read_history(spark, f"{scratch}/out").count() == 0


def test_a_stream_goes_on_through_its_query(spark, tiny, scratch):
    wh = lasting_warehouse(spark, f"{scratch}/lasting")
    first = sorted(map(str, spark_rows(drop_files.stream_company_upsert(spark, tiny, wh))))
    log = read_log(spark, f"{wh.root}/stream/arrivals").count()
    again = sorted(map(str, spark_rows(drop_files.stream_company_upsert(spark, tiny, lasting_warehouse(spark, f"{scratch}/lasting")))))
    assert again == first and read_log(spark, f"{wh.root}/stream/arrivals").count() == log > 0
