"""The table that is merged bucket by bucket, against a dictionary."""

import os
import random
import re

from dailymart.sinks.keyed import FOLDERS, KeyedTable
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def upsert(present, changes):
    """Changes win; a changed row without a value is taken out."""
    kept = present.join(changes, present["id"].eqNullSafe(changes["id"]), "left_anti")
    return kept.unionByName(changes.where("v is not null"))


def files_of(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}


def rows_of(df):
    return {r["id"]: r["v"] for r in df.collect()}


def test_merges_equal_a_dictionary_and_leave_other_buckets_alone(spark, scratch):
    rng = random.Random(1)
    root, expected = f"{scratch}/t", {i: "start" for i in [None, *range(40)]}
    KeyedTable(spark, root, SCHEMA, "id").replace(spark.createDataFrame(list(expected.items()), SCHEMA))
    for n in range(8):
        table = KeyedTable(spark, root, SCHEMA, "id")  # as a new session finds it
        before = files_of(root)
        changes = {rng.choice([None, *range(60)]): rng.choice([None, f"v{n}"]) for _ in range(3)}
        staged = spark.createDataFrame(list(changes.items()), SCHEMA)
        touched = {r[0] for r in staged.select(F.pmod(F.xxhash64("id"), F.lit(16))).collect()}
        reader = table.read()
        old = dict(expected)
        table.merge(staged, upsert)
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert rows_of(table.read()) == expected
        assert rows_of(reader) == old  # a query that began before the merge still finishes
        after = files_of(root)
        written = {int(re.search(r"bucket_folder=(\d+)-", f)[1]) for f in after if after[f] != before.get(f)}
        assert written <= touched
    folders = [d for d in os.listdir(root) if d.startswith("bucket_folder=")]
    assert len(folders) <= 16 * FOLDERS


def test_a_run_begun_again_starts_from_where_it_did(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, "id")
    assert not table.exists() and table.read().count() == 0
    table.replace(spark.createDataFrame([(1, "a")], SCHEMA))
    first = spark.createDataFrame([(1, "b"), (2, "b")], SCHEMA)
    for _ in range(7):
        table.begin("monday")
        assert rows_of(table.read()) == {1: "a"}
        table.merge(first, upsert)
        assert rows_of(table.read()) == {1: "b", 2: "b"}
    table.begin("tuesday")
    table.merge(spark.createDataFrame([(2, None)], SCHEMA), upsert)
    assert rows_of(KeyedTable(spark, f"{scratch}/t", SCHEMA, "id").read()) == {1: "b"}
    table.begin("tuesday")
    assert rows_of(table.read()) == {1: "b", 2: "b"}
