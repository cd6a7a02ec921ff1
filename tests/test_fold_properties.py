"""The order-free fold equals the daily merge applied drop by drop in date order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailymart.operators.merge import fold_drops, upsert
from dailymart.schemas import COMPANIES
from tests.compare import spark_rows

DAYS = [dt.date(2024, 1, d) for d in range(1, 8)]
CITIES = st.sampled_from([None, "Paris", "PARIS", "Lyon", " Nice"])

drop = st.tuples(
    st.sampled_from(DAYS),
    st.dictionaries(st.integers(1, 8), st.tuples(st.sampled_from(["a", "b", None]), CITIES, st.sampled_from(["75001", None])), max_size=5),
)
start_rows = st.dictionaries(st.integers(1, 8), CITIES, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drops=st.lists(drop, max_size=4, unique_by=lambda d: d[0]), start=start_rows, shuffle=st.randoms())
def test_fold_equals_sequential_merge(spark, drops, start, shuffle):
    start_df = spark.createDataFrame(
        [(i, "s", c, "00000", dt.date(2023, 6, 1), None) for i, c in start.items()], COMPANIES
    )
    rows = [(i, a, c, z, day) for day, body in drops for i, (a, c, z) in body.items()]
    shuffle.shuffle(rows)
    accepted = spark.createDataFrame(rows, "id bigint, address string, city string, zip string, drop_date date")
    folded = sorted(spark_rows(fold_drops(start_df, accepted)))
    replayed = sorted(spark_rows(fold_drops(start_df, accepted.unionByName(accepted))))
    table = start_df
    for day, body in sorted(drops):
        staged = spark.createDataFrame([(i, a, c, z) for i, (a, c, z) in body.items()], "id bigint, address string, city string, zip string")
        table = upsert(table, staged, day)
    sequential = sorted(spark_rows(table))
    assert folded == sequential
    assert replayed == sequential
