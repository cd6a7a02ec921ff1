import datetime as dt
import glob
import os

from dailymart.sinks.warehouse import land_text
from dailymart.sources.drops import read_drops
from dailymart.sources.export import read_ndjson_lines

HEADER = "id,address,city,zip,created_at\n"


def test_landing_keeps_lines_unchanged(spark, scratch):
    # Invented lines, including unicode, padding and a line that is not JSON.
    lines = ['{"id":1,"city":"Orléans ✨"}', "  padded  ", '{"id":2', ""]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    path = land_text(df, os.path.join(scratch, "landing"), dt.date(2024, 3, 31))
    assert path.endswith("/20240331")
    back = sorted(r["line"] for r in read_ndjson_lines(spark, path).collect())
    assert back == sorted(lines)
    written = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "part-*")))
    assert sorted(written.split("\n")[:-1]) == sorted(lines)


def test_date_range_read_picks_files_by_name(spark, scratch):
    folder = os.path.join(scratch, "drops")
    os.makedirs(folder)
    # Invented drops on three days, and a file whose name is not a date.
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        with open(os.path.join(folder, f"{day}.csv"), "w", encoding="utf-8") as f:
            f.write(HEADER + f"{day[-1]},a,b,c,{day}\n")
    with open(os.path.join(folder, "notes.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "9,a,b,c,2024-03-02\n")
    got = sorted(r["file_name"] for r in read_drops(spark, folder, dt.date(2024, 3, 2), dt.date(2024, 3, 3)).collect())
    assert got == ["2024-03-02.csv", "2024-03-03.csv"]
    assert read_drops(spark, folder).count() == 3
