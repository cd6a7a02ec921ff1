"""The export parser agrees with the load rules written directly in Python."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailymart.schemas import LISTING
from dailymart.sources.export import key_types, parse_export_lines, refusal_reason

INTS = {f.name for f in LISTING.fields if f.dataType.simpleString() == "bigint"}
DOUBLES = {f.name for f in LISTING.fields if f.dataType.simpleString() == "double"}
DATES = {f.name for f in LISTING.fields if f.dataType.simpleString() == "date"}

scalars = st.one_of(
    st.none(),
    st.integers(-5, 10**6),
    st.sampled_from([2**70, 3.5, 1e3, True, "12", "-4", " 7", "N/A", "", "2024-03-01", "2024-02-30", "2024-1-5", "0.25", "x"]),
)
coordinates = st.one_of(
    st.none(),
    st.fixed_dictionaries({}, optional={"lon": scalars, "lat": scalars}),
    st.sampled_from(["here", 5, [1, 2]]),
)
keys = st.sampled_from([f.name for f in LISTING.fields if f.name not in ("coordinates", "id", "host_id")] + ["extra", "ID"])
ids = st.one_of(st.integers(1, 10**9), st.integers(1, 10**9), st.integers(1, 10**9).map(str), scalars)
objects = st.builds(
    lambda key_ids, pairs, coord: {**key_ids, **pairs, **({} if coord == "absent" else {"coordinates": coord})},
    st.fixed_dictionaries({}, optional={"id": ids, "host_id": ids}).filter(lambda d: len(d) == 2 or d == {}) | st.fixed_dictionaries({"id": ids, "host_id": ids}),
    st.dictionaries(keys, scalars, max_size=6),
    st.one_of(st.just("absent"), coordinates),
)
lines = st.one_of(
    objects.map(json.dumps),
    objects.map(json.dumps),
    objects.map(json.dumps),
    objects.map(lambda o: json.dumps(o)[:-3]),
    st.sampled_from(["[1,2]", "null", "7", '"text"']),
)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _converts(name, v):
    t = _text(v)
    if name in INTS:
        return isinstance(v, str) and re.fullmatch(r"-?[0-9]+", t) is not None and -(2**63) <= int(t) < 2**63 or (
            isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
        )
    if name in DOUBLES:
        if isinstance(v, bool):
            return False
        return isinstance(v, (int, float)) or re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) is not None
    if name in DATES:
        if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return True


def expected_reason(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for key, missing, bad in (("id", "missing_id", "bad_id"), ("host_id", "missing_host", "bad_host")):
        if obj.get(key) is None:
            return missing
        if not _converts(key, obj[key]):
            return bad
    for name, v in obj.items():
        if name in ("id", "host_id", "coordinates") or v is None or name not in {f.name for f in LISTING.fields}:
            continue
        if not _converts(name, v):
            return "bad_value"
    coord = obj.get("coordinates")
    if coord is not None:
        if not isinstance(coord, dict):
            return "bad_value"
        for part in ("lon", "lat"):
            if coord.get(part) is not None and not _converts("reviews_per_month", coord[part]):
                return "bad_value"
    return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=60))
def test_refusal_reasons_match(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "n int, line string")
    got = {r["n"]: r["reason"] for r in parse_export_lines(df, keep=("n",)).select("n", refusal_reason().alias("reason")).collect()}
    for i, line in enumerate(batch):
        assert got[i] == expected_reason(line), line


def test_only_one_whole_object_is_a_line(spark):
    # Invented lines that hold an object, but not only one.
    good = '{"id":1,"host_id":2}'
    broken = [good + tail for tail in ("] trailing", "]]]", "]", ",{}", " x", "}", ',{"_end":"1"}')]
    broken += ['{"id":1,"host_id":2,"x":NaN}', '{"id":1,"host_id":2,"x":-Infinity}', "{'id':1,'host_id':2}", f"[{good}]", "", "null", good[:-1]]
    whole = [good, f"  {good} ", '{"id":1,"host_id":2,"_end":"1","x":{"y":[1]}}']
    df = spark.createDataFrame([(line,) for line in broken + whole], "line string")
    valid = {r["line"] for r in parse_export_lines(df, keep=()).where("valid").collect()}
    assert valid == set(whole)


def test_keys_of_a_deeply_nested_line_count(spark):
    # Invented line whose value is nested deeper than Python reads.
    line = '{"id":1,"a":' + "[" * 200_000 + '"]"' + "]" * 200_000 + ',"b":{"c":"}"},"d":"x"}'
    df = spark.createDataFrame([(dt.date(2024, 3, 29), line)], "export_date date, line string")
    found = {r["key"]: r["json_type"] for r in key_types(df).collect() if r["json_type"] != "missing"}
    assert found == {"id": "integer", "a": "array", "b": "object", "d": "string"}
