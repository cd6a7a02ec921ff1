"""Tables that merges change by key, rewriting only the part that the changes fall in.

Rows are dealt to buckets by a hash of their key, and each bucket is a folder of Parquet files. A
merge reads the buckets that hold changed keys, writes their new content to free folders
beside the old ones and then replaces one small file that says which folders count. All other
buckets keep their files. A reader sees the table before or after a merge, never between.

A bucket has a fixed number of folders that are written in turn, so however many merges
there are, storage stays bounded, and what a merge replaces stays for a while for queries that
still read it.

``begin`` names the run that the next changes belong to. Beginning the same run again takes the
table back to where that run found it, so a run can break off anywhere and be repeated.

One writer at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.sources import paths

BUCKETS = 16
#: Folders of a bucket: one that counts, one that a repeated run goes back to, and two for readers.
FOLDERS = 4
_STATE = "_current"
_FOLDER = "bucket_folder"


class KeyedTable:
    """The table under ``root``, whose rows have at most one of each value of ``key`` (NULL is a value)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self._new = {"buckets": buckets, "used": {}, "last": {}, "before": {}, "run": None}

    def exists(self) -> bool:
        """Whether the table has ever been written."""
        return paths.exists(self.spark, f"{self.root}/{_STATE}")

    @property
    def _state(self) -> dict:
        """Which folder of each bucket counts, which was written last, and where the run began."""
        return json.loads(paths.read_file(self.spark, f"{self.root}/{_STATE}")) if self.exists() else self._new

    def _save(self, **changes) -> None:
        paths.replace_file(self.spark, f"{self.root}/{_STATE}", json.dumps(self._state | changes).encode())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self._state["buckets"])).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table as it is now; with ``buckets``, only their rows."""
        used = self._state["used"]
        chosen = [f"{b}-{folder}" for b, folder in used.items() if buckets is None or int(b) in buckets]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField(_FOLDER, T.StringType())])
        return self.spark.read.schema(schema).parquet(self.root).where(F.col(_FOLDER).isin(chosen)).drop(_FOLDER)

    def begin(self, run: str) -> None:
        """Start a run: changes from here on are its own, and beginning it again undoes them."""
        state = self._state
        if state["run"] == run:
            self._save(used=state["before"])
        else:
            self._save(run=run, before=state["used"])

    @staticmethod
    def _free_folder(state: dict, bucket: str) -> int:
        taken = {state[kind].get(bucket) for kind in ("used", "before")}
        last = state["last"].get(bucket, FOLDERS - 1)
        return next(f for f in ((last + n) % FOLDERS for n in range(1, FOLDERS + 1)) if f not in taken)

    def _files(self, folders: dict[str, int]) -> dict[str, set[str]]:
        return {b: paths.file_names(self.spark, f"{self.root}/{_FOLDER}={b}-{folder}") for b, folder in folders.items()}

    def _write(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make ``rows`` the content of ``buckets``."""
        if not buckets:
            return
        state = self._state
        folders = {str(b): self._free_folder(state, str(b)) for b in buckets}
        by_bucket = F.lit([folders.get(str(b), 0) for b in range(state["buckets"])])
        before = self._files(folders)
        folder = F.concat_ws("-", self._bucket(), F.get(by_bucket, self._bucket())).alias(_FOLDER)
        spread = rows.select(*self.schema.names, folder).repartition(_FOLDER).sortWithinPartitions(_FOLDER, self.key)
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_FOLDER).parquet(self.root)
        filled = {b for b, files in self._files(folders).items() if files - before[b]}  # a bucket can end up without rows
        used = {b: f for b, f in state["used"].items() if b not in folders}
        self._save(used=used | {b: f for b, f in folders.items() if b in filled}, last=state["last"] | folders)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content."""
        self._write(rows, list(range(self._state["buckets"])))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that ``keys`` fall in; never more than the table has."""
        return [row[0] for row in keys.select(self._bucket()).distinct().collect()]

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of all buckets that ``changes`` have keys in by ``combine(rows, changes)``.

        ``combine`` gets the present rows of these buckets and has to return what they hold
        afterwards; it may change only keys that ``changes`` have.
        """
        buckets = self.buckets_of(changes)
        self._write(combine(self.read(buckets), changes), buckets)
