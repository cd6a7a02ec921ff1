"""Exact substring dedup: every byte that lies in a long repeated string goes, except
where the string stands first.

Sorting the suffixes of a whole corpus would move every byte many times over, so only
places that can matter are sorted:

1. Each string of ``LENGTH`` bytes has one anchor: those ``GRAM`` bytes in it that hash
   lowest. Equal strings have the same anchor, so a string can only repeat where an
   anchor's bytes do. All others are dropped.
2. An anchor stands for its context, the strings in a row whose anchor it is. Contexts that
   are equal as a whole need no sorting: all but the first are repeats from end to end.
3. What is left are first contexts that share an anchor but not everything, mostly at
   the edges of repeated passages. They are gathered by anchor and go through a suffix
   array: only suffixes smaller than their successors are sorted directly, the rest
   follow by scanning buckets, and neighbours with a common prefix of ``LENGTH``
   bytes are repeats. Anchors with very many different contexts (a line that
   half the corpus has) are spread out instead, one row for each string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm.columns import spare_name
from dailymart.llm.minimizers import sliding
from dailymart.llm.stored import stored
from dailymart.sources.tables import read_table

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1  # grams in a string
#: Contexts of one anchor that are sorted together; beyond, they are spread out by string.
CROWD = 4096
#: Bytes that are sorted at once, unless one anchor has more. Sorting takes about a hundred times as much memory.
SORTED_BYTES = 1 << 20

_RANGES = "doc_id bigint, start bigint, end bigint"


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    padded = np.r_[text, np.zeros(7, np.uint8)].astype(np.uint64)
    pairs = padded[:-1] << np.uint64(8) | padded[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    return fours[:-4] << np.uint64(32) | fours[4:]


def contexts(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the contexts of a text, and the hashes of their anchors' bytes."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = words_at(np.frombuffer(text, np.uint8))
    grams = np.zeros(len(text) - GRAM + 1, np.uint64)
    for k in range(0, GRAM, 8):
        grams = (grams ^ words[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    lowest = sliding(np.minimum, grams, WINDOW)
    # The next string has another anchor if its lowest hash differs, or if this string begins with its anchor.
    first = np.flatnonzero(np.r_[True, (lowest[1:] != lowest[:-1]) | (lowest[:-1] == grams[: len(lowest) - 1])])
    return first, np.r_[first[1:], len(lowest)] - 1 + LENGTH, lowest[first]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                start, end, grams = contexts(text or b"")
                hashes = [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())]
                place = (start << 8 | end - start).view(np.uint64)
                rows.append((grams, np.array(hashes, np.uint64), np.full(len(start), doc_id, np.int64).view(np.uint64), place))
            columns = [np.concatenate(c).view(np.int64) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["gram", "context", "doc_id", "place"])


def suffix_order(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes at least."""
    n = len(text)
    # A suffix is larger than its successor if the first change after it is downwards.
    change = np.flatnonzero(text[:-1] != text[1:])
    down = np.r_[text[change] > text[change + 1], True]
    larger = down[np.searchsorted(change, np.arange(n))]

    # Direct sort of the others, eight bytes at a time; only ties go on.
    words = np.r_[words_at(text), np.zeros(depth + 8, np.uint64)]
    direct = np.flatnonzero(~larger)
    direct = direct[np.argsort(words[direct], kind="stable")]
    key = words[direct]
    tied = np.r_[False, key[1:] == key[:-1]]
    for offset in range(8, depth, 8):
        open_ = np.flatnonzero(tied | np.r_[tied[1:], False])
        if not len(open_):
            break
        group = np.cumsum(~tied[open_])
        key = words[direct[open_] + offset]
        # Groups that agree in these bytes too stay as they are; repeats do so to the end.
        uneven = np.zeros(group[-1] + 1, bool)
        uneven[group[1:][(group[1:] == group[:-1]) & (key[1:] != key[:-1])]] = True
        some = np.flatnonzero(uneven[group])
        order = some[np.lexsort((key[some], group[some]))]
        direct[open_[some]], key[some] = direct[open_[order]], key[order]
        tied[open_] = np.r_[False, (key[1:] == key[:-1]) & (group[1:] == group[:-1])]

    # The rest by scanning buckets of equal first bytes: a larger suffix follows its successor.
    of_byte = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        found = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        parts = []
        while len(found):
            parts.append(found)
            found = found[found > 0] - 1
            found = found[larger[found] & (text[found] == byte)]
        bucket = np.concatenate([np.zeros(0, np.int64), *parts, direct[of_byte[byte] : of_byte[byte + 1]]])
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[larger[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        first, begin = np.unique(text[before], return_index=True)
        for b, some in zip(first.tolist(), np.split(before, begin[1:])):
            waiting[b].append(some)
    return np.concatenate(result)


def repeated_starts(slices: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``LENGTH`` bytes in ``slices`` that an earlier slice, or place in it, has too.

    ``places`` ranks the starts of the slices. Returns the slice and the offset of each repeat.
    """
    text = np.frombuffer(b"".join(slices), np.uint8)
    sizes = np.fromiter(map(len, slices), np.int64, len(slices))
    begin = np.cumsum(sizes) - sizes
    order = suffix_order(text)
    words = np.r_[words_at(text), np.zeros(LENGTH, np.uint64)]
    same = np.arange(1, len(order))  # suffixes that agree with their neighbour so far
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same = same[words[order[same] + offset] == words[order[same - 1] + offset]]
    fresh = np.ones(len(order), bool)
    fresh[same] = False
    group = np.cumsum(fresh)
    owner = np.searchsorted(begin, order, "right") - 1
    offset = order - begin[owner]
    whole = offset + LENGTH <= sizes[owner]
    group, owner, offset = group[whole], owner[whole], offset[whole]
    by_place = np.lexsort((places[owner] + offset, group))
    group, owner, offset = group[by_place], owner[by_place], offset[by_place]
    at = places[owner] + offset
    head = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]][: len(group)], np.arange(len(group)), 0))
    later = at > at[head]  # slices may overlap, and a string is no repeat of itself
    return owner[later], offset[later]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as ranges in order that don't touch."""
    order = np.argsort(starts, kind="stable")
    starts, upto = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > upto[:-1]][: len(starts)]
    return starts[new], upto[np.r_[new[1:], True][: len(starts)]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the contexts at ``places`` out of each text."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            rows = []
            for row in batch.slice(first, 500).to_pylist():
                for gram, place in zip(row["grams"], row["places"]):
                    start = place >> 8
                    rows.append((gram, row["doc_id"], start, row["text"][start : start + (place & 255)]))
            columns = [*zip(*rows)] or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], ["gram", "doc_id", "start", "bytes"])


def _sorted_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among rows that arrive sorted by anchor; the last anchor may go on in the next batch."""

    def ranges(rows: pd.DataFrame) -> pd.DataFrame:
        ids, rank = np.unique(rows["doc_id"].to_numpy(np.int64), return_inverse=True)
        places = rank << 40 | rows["start"].to_numpy(np.int64)
        owner, offset = repeated_starts(rows["bytes"].tolist(), places)
        begin, end = _merged(places[owner] + offset, places[owner] + offset + LENGTH)
        return pd.DataFrame({"doc_id": ids[begin >> 40], "start": begin & (1 << 40) - 1, "end": end & (1 << 40) - 1})

    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        size += int(batch["bytes"].map(len).sum())
        if size >= SORTED_BYTES and batch["gram"].iat[0] != batch["gram"].iat[-1]:
            rows = pd.concat(held, ignore_index=True)
            last = rows["gram"] == rows["gram"].iat[-1]
            yield ranges(rows[~last])
            held, size = [rows[last]], int(rows["bytes"][last].map(len).sum())
    if held:
        yield ranges(pd.concat(held, ignore_index=True))


def _spread_repeats(slices: DataFrame) -> DataFrame:
    """The same for anchors with a crowd of contexts: each string is a row, and the first of equals wins."""
    offsets = F.sequence(F.lit(0), F.length("bytes") - LENGTH)
    strings = slices.select("doc_id", "start", "bytes", F.explode(offsets).alias("offset"))
    strings = strings.select(
        F.unhex(F.sha2(F.substring("bytes", F.col("offset") + 1, F.lit(LENGTH)), 256)).alias("string"),
        F.struct("doc_id", (F.col("start") + F.col("offset")).alias("start")).alias("at"),
    )
    firsts = strings.groupBy("string").agg(F.min("at").alias("first"))
    later = strings.join(firsts, "string").where(F.col("at") > F.col("first"))
    return later.select("at.doc_id", "at.start", (F.col("at.start") + LENGTH).alias("end"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges [``start``, ``end``) of UTF-8 bytes that repeat a string of ``LENGTH`` bytes
    which begins earlier: in a smaller ``doc_id``, or further up in the same text.

    Ranges may overlap. ``doc_id`` is what tells texts apart: rows without one are
    left out, and rows that repeat one count as the same text.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sampled = texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(_anchor_rows, "gram bigint, context bigint, doc_id bigint, place bigint")
    # Counts are stored before they are joined: a join of two plain shuffles can split the rows of a hot anchor.
    often = stored(sampled.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "often")
    shared = stored(sampled.join(often, "gram", "left_semi"), "anchors")

    at = F.struct("doc_id", "place")
    firsts = stored(shared.groupBy("gram", "context").agg(F.min(at).alias("first")), "firsts")
    size, start = F.col("place").bitwiseAND(255), F.shiftright("place", 8)
    whole = shared.join(firsts, ["gram", "context"]).where(at > F.col("first"))
    copies = whole.select("doc_id", start.alias("start"), (start + size).alias("end"))

    groups = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    heads = firsts.join(groups, "gram").select("gram", "first.*", (F.col("contexts") > CROWD).alias("crowded"))

    def slices(some: DataFrame) -> DataFrame:
        by_doc = some.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "place")).alias("p"))
        placed = by_doc.select("doc_id", F.col("p.gram").alias("grams"), F.col("p.place").alias("places"))
        joined = texts.join(placed, "doc_id").select("doc_id", F.col("text").cast("binary"), "grams", "places")
        return joined.mapInArrow(_slices, "gram bigint, doc_id bigint, start bigint, bytes binary")

    gathered = slices(heads.where(~F.col("crowded"))).repartition("gram").sortWithinPartitions("gram")
    edges = gathered.mapInPandas(_sorted_repeats, _RANGES)
    return copies.unionByName(edges).unionByName(_spread_repeats(slices(heads.where("crowded"))))


def without_repeats(docs: DataFrame, column: str = "kept") -> DataFrame:
    """``docs`` with a struct ``column``: ``bytes``, what is left of the text, and
    ``n_removed`` and ``n_spans``, the number of bytes and of runs taken out.

    What is left may begin or end inside a character. Null and empty texts, and rows
    without a ``doc_id``, lose nothing.
    """

    @F.pandas_udf("struct<bytes:binary,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pd.Series, all_starts: pd.Series, all_ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts, ends in zip(texts, all_starts, all_ends):
            text = text or b""
            if starts is None or not len(starts):
                rows.append((text, 0, 0))
                continue
            starts, ends = _merged(starts, ends)
            kept = [text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])]
            rows.append((b"".join(kept), int((ends - starts).sum()), len(starts)))
        return pd.DataFrame(rows, columns=["bytes", "n_removed", "n_spans"])

    ranges = spare_name(docs, "ranges")
    found = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(ranges))
    # The same rows go into both joins, here and for the contexts, so Spark shuffles the texts once.
    known = docs.where(F.col("doc_id").isNotNull()).join(found, "doc_id", "left")
    every = known.unionByName(docs.where(F.col("doc_id").isNull()), allowMissingColumns=True)
    return every.withColumn(column, cut(F.col("text").cast("binary"), F.col(f"{ranges}.start"), F.col(f"{ranges}.end"))).drop(ranges)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = F.col("kept")
    return without_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        kept["n_removed"].alias("n_removed"),
        kept["n_spans"].alias("n_spans"),
        F.sha2(kept["bytes"], 256).alias("kept_sha256"),
    )
