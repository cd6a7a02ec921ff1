import json
from collections import Counter

import pytest

from dailymart.plans import exports
from dailymart.schemas import LISTING_COLUMNS
from dailymart.sources.export import parse_export_lines
from dailymart.sources.tables import read_table
from tests.compare import assert_same

ORACLES = [
    (exports.export_parse, exports.EXPORT_PARSE_SQL),
    (exports.export_quarantine, exports.EXPORT_QUARANTINE_SQL),
    (exports.export_country_breakdown, exports.EXPORT_COUNTRY_BREAKDOWN_SQL),
    (exports.listings_refresh, exports.LISTINGS_REFRESH_SQL),
    (exports.export_vs_snapshot_diff, exports.EXPORT_VS_SNAPSHOT_DIFF_SQL),
    (exports.stream_export_landing, exports.STREAM_EXPORT_LANDING_SQL),
    (exports.stream_listing_city_counts, exports.STREAM_LISTING_CITY_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_oracle(spark, sf001, odd, query, sql):
    for base in (sf001, odd):
        assert_same(query(spark, base), sql, base)


def _brute_force(line):
    """Brute-force typing of one line with the json module."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return obj


def test_parse_flags_match_python_json(spark):
    # Invented lines covering each refusal reason.
    lines = [
        '{"id":1,"host_id":2,"city":"Paris","column_19":"France"}',
        '{"id":"3","host_id":"4","minimum_nights":"2","coordinates":{"lon":"2.5","lat":null}}',
        '{"id":1,"host_id":',
        '[1,2]',
        'null',
        '{"host_id":2}',
        '{"id":"abc","host_id":2}',
        '{"id":5}',
        '{"id":5,"host_id":1.5}',
        '{"id":5,"host_id":6,"availability_365":"N/A"}',
        '{"id":5,"host_id":6,"last_review":"2024-1-5"}',
        '{"id":5,"host_id":6,"coordinates":"here"}',
        '{"id":5,"host_id":6,"extra":{"x":1},"ID":9}',
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = {r["line"]: r for r in parse_export_lines(df, keep=()).collect()}
    expected_reason = [None, None, "not_json", "not_json", "not_json", "missing_id", "bad_id",
                       "missing_host", "bad_host", "bad_value", "bad_value", "bad_value", None]
    from dailymart.sources.export import refusal_reason
    reasons = {r["line"]: r["reason"] for r in parse_export_lines(df, keep=()).select("line", refusal_reason().alias("reason")).collect()}
    for line, reason in zip(lines, expected_reason):
        assert reasons[line] == reason, line
        obj = _brute_force(line)
        assert got[line]["is_object"] == (obj is not None)
    row = got[lines[1]]
    assert (row["id"], row["host_id"], row["minimum_nights"]) == (3, 4, 2)
    assert row["coordinates"]["lon"] == 2.5 and row["coordinates"]["lat"] is None


def test_a_line_is_exactly_one_object(spark):
    # Invented lines: only the first three are one JSON object each, and the third quotes its coordinates.
    lines = [
        '{"id":1,"host_id":2}',
        ' {"id":1,"host_id":2,"coordinates":{"lon":1.5,"lat":2}} ',
        '{"id":1,"host_id":2,"coordinates":"{\\"lon\\":1.5}"}',
        '{"id":1,"host_id":2} trailing',
        '{"id":1,"host_id":2}{"id":3}',
        '{"id":1,"host_id":2},{"id":3,"host_id":4}',
        "{'id':1,'host_id':2}",
        '[{"id":1,"host_id":2}]',
        '{"id":1,"host_id":2',
        "null", "1", '"text"', "", "[]",
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "export_date int, line string")
    got = {r["export_date"]: (r["is_object"], r["valid"]) for r in parse_export_lines(df).collect()}
    assert got == {i: (i < 3, i < 2) for i in range(len(lines))}


def test_schema_drift_matches_python_json(spark, tiny, odd):
    kinds = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    for base in (tiny, odd):
        expected = Counter()
        for row in read_table(spark, base, "export_lines").collect():
            if (found := _brute_force(row["line"])) is not None:
                expected.update((row["export_date"], k, kinds[type(v)]) for k, v in found.items())
                expected.update((row["export_date"], k, "missing") for k in LISTING_COLUMNS if k not in found)
        got = exports.export_schema_drift(spark, base).collect()
        assert {(r["export_date"], r["key"], r["json_type"]): r["n_lines"] for r in got} == expected
        assert all(r["declared"] == (r["key"] in LISTING_COLUMNS) for r in got)
