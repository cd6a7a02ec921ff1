"""Benchmark decontamination: find test items in training text and take them out.

The word n-grams ("windows") of the test items go into a hash table that is
broadcast; each document is scanned once against it. Words are compared after
normalisation: A-Z count as lower case, and words are runs of ASCII letters,
digits and all characters beyond ASCII. A first look tells whether all words of a
window occur in test items at all; only then is the window itself looked up,
and the table compares its words one by one, so a hit is never a hash collision.

The broadcast stays bounded: items are taken in blocks of ``BLOCK_BYTES`` of text,
and a larger benchmark costs one more pass over the documents for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm.columns import spare_name
from dailymart.session import cut_lineage
from dailymart.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
#: A document is contaminated if one word in so many, or more, lies in a hit.
WORDS_PER_HIT = 20

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_FOUND = "n_words bigint, starts array<int>, ends array<int>, items array<string>"


def words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return (text or b"").translate(_LETTERS).split()


class Windows:
    """The windows of some test items, by the numbers of their words."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], width: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = {}  # by window length, then by window
        for item, text in items:
            own = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], np.int32)
            size = min(width, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                names = self.items.setdefault(size, {}).setdefault(own[at : at + size].tobytes(), set())
                if item is not None:
                    names.add(item)

    def scan(self, text: bytes | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them lie in a window, and the items with such windows."""
        own = np.fromiter(map(self.numbers.get, words(text), repeat(0)), np.int32)
        hit, found = np.zeros(len(own), bool), set()
        known = np.r_[0, np.cumsum(own > 0)]
        for size, table in self.items.items():
            for at in np.flatnonzero(known[size:] - known[:-size] == size).tolist():
                names = table.get(own[at : at + size].tobytes())
                if names is not None:
                    hit[at : at + size] = True
                    found |= names
        return len(own), hit, found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if block and size + len(text or b"") > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text and bytes(text)))
        size += len(text or b"")
    yield block


def _scan(windows, text: Column, before: Column) -> Column:
    """Word ranges and items found in ``text``, joined with those of earlier blocks."""

    @F.pandas_udf(_FOUND)
    def of(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for value, starts, ends, items in zip(texts, earlier["starts"], earlier["ends"], earlier["items"]):
            n, hit, found = windows.value.scan(value)
            for a, b in zip(starts, ends):
                hit[a:b] = True
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
            rows.append((n, edges[::2], edges[1::2], sorted(found.union(items))))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return of(text, before)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "hits",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct ``column``: ``n_words``, the ranges [start, end) of words
    that lie in any occurrence of a test window, and the sorted ``items`` found.

    An item shorter than a window is one window; an item without words is none.
    Null texts have no words. Repeated items count once; an item without an id
    marks words but is not listed.
    """
    context = docs.sparkSession.sparkContext
    nothing = F.from_json(F.lit('{"n_words":0,"starts":[],"ends":[],"items":[]}'), _FOUND)
    found = docs.withColumn(column, nothing)
    for k, block in enumerate(_blocks(benchmark, block_bytes)):
        found = cut_lineage(found) if k else found
        windows = context.broadcast(Windows(block, window_words))
        found = found.withColumn(column, _scan(windows, F.col("text").cast("binary"), F.col(column)))
    return found


def hit_words(hits: Column) -> Column:
    """Number of words in the ranges of ``hits``."""
    lengths = F.zip_with(hits["starts"], hits["ends"], lambda a, b: b - a)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n)


def is_contaminated(hits: Column) -> Column:
    """Whether hits make up a twentieth of the words or more."""
    return (hit_words(hits) > 0) & (hit_words(hits) * WORDS_PER_HIT >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all others stay as they are."""
    hits = spare_name(docs, "hits")
    return benchmark_hits(docs, benchmark, hits).where(~is_contaminated(F.col(hits))).drop(hits)


def cut_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit taken out of the text, from its first word to its last."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, hits: pd.DataFrame) -> pd.Series:
        kept = []
        for text, starts, ends in zip(texts, hits["starts"], hits["ends"]):
            if len(starts):
                at = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_LETTERS))]
                for a, b in zip(starts[::-1], ends[::-1]):
                    text = text[: at[a][0]] + text[at[b - 1][1] :]
            kept.append(text.decode() if text is not None else None)
        return pd.Series(kept)

    hits = spare_name(docs, "hits")
    found = benchmark_hits(docs, benchmark, hits)
    return found.withColumn("text", without(F.col("text").cast("binary"), F.col(hits))).drop(hits)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text, and whether that is too much."""
    found = benchmark_hits(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )
