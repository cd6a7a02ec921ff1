"""Jobs over a month of drop files, against a replay in plain Python."""

import csv
import datetime as dt
import io
from collections import Counter

import pytest

from dailymart.plans import drop_files
from dailymart.sources.tables import read_table
from tests.compare import spark_rows
from tests.test_streams import HEADER, _accept

COLUMNS = HEADER.split(",")


def by_name(body):
    """The body with its columns in the usual order, or None if one is missing."""
    rows = [r for r in csv.reader(io.StringIO(body.removeprefix("﻿"), newline="")) if r]
    if not rows or not set(COLUMNS) <= set(rows[0]):
        return None
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    for row in rows:
        writer.writerow([row[rows[0].index(c)] for c in COLUMNS if rows[0].index(c) < len(row)])
    return out.getvalue()


def merged(start, files, last_day):
    table = {r[0]: list(r) for r in start}
    for name in sorted(files):
        body = by_name(files[name])
        accepted = body and dt.date.fromisoformat(name[:-4]) <= last_day and _accept(name, body)
        for ident, *attributes in accepted[1] if accepted else []:
            if ident in table:
                table[ident][1:4], table[ident][5] = attributes, accepted[0]
            else:
                table[ident] = [ident, *attributes, accepted[0], None]
    return table


def newest(rows, by=lambda r: True):
    return {r["file_name"]: r["body"] for r in sorted(filter(by, rows), key=lambda r: r["landed_at"])}


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_folder_merge_equals_a_replay(spark, base):
    start = spark_rows(drop_files._companies_before_stream(spark, base))
    files = newest(read_table(spark, base, "drop_files").collect())
    expected = sorted(map(tuple, merged(start, files, dt.date.max).values()))
    assert sorted(spark_rows(drop_files.drop_folder_merge(spark, base))) == expected


def test_change_feed_brings_a_copy_up_to_date(spark, base):
    start = spark_rows(drop_files._companies_before_stream(spark, base))
    files = newest(read_table(spark, base, "drop_files").collect())
    before, after = (merged(start, files, dt.date(2024, 4, day)) for day in (7, 21))
    feed = spark_rows(drop_files.company_change_feed(spark, base))
    expected = [(k, "update" if k in before else "insert", *v[1:]) for k, v in after.items() if before.get(k) != v]
    assert sorted(feed) == sorted(expected) and feed
    assert before | {k: [k, *row] for k, _, *row in feed} == after


def test_late_corrections_equal_two_replays(spark, base):
    start = spark_rows(drop_files._companies_before_stream(spark, base))
    rows = read_table(spark, base, "drop_files").collect()
    noon = lambda r: dt.datetime.fromisoformat(r["file_name"][:10]) + dt.timedelta(days=1, hours=12)
    expected = set()
    for day in (dt.date(2024, 4, n) for n in range(1, 31)):
        published, corrected = (
            Counter(r[2] and r[2].upper() for r in merged(start, files, day).values())
            for files in (newest(rows, lambda r: r["landed_at"] <= noon(r)), newest(rows))
        )
        expected |= {(day, c, published.get(c), corrected.get(c)) for c in published | corrected if published[c] != corrected[c]}
    assert set(spark_rows(drop_files.late_drop_corrections(spark, base))) == expected
