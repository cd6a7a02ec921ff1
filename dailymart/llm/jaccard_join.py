"""Similarity join of texts by the share of word shingles that they have in common.

Texts with the same shingles form a class, and classes are joined, not texts. No link is lost:

1. Linked sets are so alike that one of the rarest shingles of each is in both. Sets meet
   under their rarest shingles only. How rare a shingle is comes from counters of a fixed
   number, filled by the whole corpus; sets need the same order, not exact counts.
2. Under a shingle, each set is held against the most typical one first. That
   joins the many versions of one text without pairing them all.
3. What is still apart there meets in tiles: sets of one shingle and one band of sizes, cut into
   blocks if there are many.
4. Each set has a bitmap in which every shingle flips one bit. Two bitmaps differ in no more bits
   than the sets do in shingles, so counting bits bounds the overlap from above. Large sets fill that
   bitmap and have a finer one too, by which their pairs are looked through once more.
5. Pairs that pass are compared exactly. Only texts that are in such a pair move between machines, as text,
   which takes less room than the hashes of its shingles.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailymart.llm.stored import marked, stored
from dailymart.operators.graph import components
from dailymart.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
COUNTERS = 1 << 20
SHELF = 1 << 14  # counters that travel together
BITS = 512
TILE_ROWS = 4096  # sets on either side of a tile
FEW = 256  # sets of one shingle that meet in one tile, whatever their sizes
PAIRS_AT_ONCE = 1 << 20

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle.

    A-Z count as lower case, and words end at ASCII white space.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        total = (total ^ (total >> np.uint64(29))) * _MIX[place % 4] + hashes[place : len(words) - size + 1 + place]
    return np.unique((total ^ (total >> np.uint64(32))) * _MIX[0])


def bitmap(hashes: np.ndarray, size: int = BITS) -> bytes:
    bits = np.bincount((hashes >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def fine_bitmap(hashes: np.ndarray) -> bytes | None:
    """A bitmap with a bit or more for each shingle, for sets that fill the usual one."""
    return bitmap(hashes, 1 << len(hashes).bit_length()) if len(hashes) > 2 * BITS else None


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two bitmaps differ, the longer one folded to the size of the other."""
    size = min(len(a), len(b)) // 8
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, size)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def code_of(hashes: np.ndarray) -> int:
    """A number for the whole set."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def least_common(a, b, percent: int):
    """How many shingles sets of ``a`` and ``b`` shingles must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def _row_id() -> Column:
    """A number for the document's id and text; only repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def _describe(width: int):
    """Size, code and bitmap of each text's set, then how often shingles fell on each counter."""
    names = ["doc_id", "row_id", "code", "n", "bits", "fine", "shelf", "counts"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kinds = np.zeros(COUNTERS, np.int64), (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column(2)]
            if sets:
                counts += np.bincount(np.concatenate(sets).astype(np.int64) & (COUNTERS - 1), minlength=COUNTERS)
            made = [pa.array(map(of_set, sets), kind) for of_set, kind in zip((code_of, len, bitmap, fine_bitmap), kinds)]
            none = [pa.nulls(len(sets), kind) for kind in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made, *none], names)
        shelves = counts.reshape(-1, SHELF)
        used = np.flatnonzero(shelves.any(1))
        none = [pa.nulls(len(used), kind) for kind in (pa.int64(), pa.int64(), *kinds)]
        packed = pa.array([zlib.compress(shelves[k].tobytes(), 1) for k in used], pa.binary())
        yield pa.RecordBatch.from_arrays([*none, pa.array(used, pa.int32()), packed], names)

    return of


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tasks' counts of each shelf added up, as logarithms."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for shelf, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[shelf] = total.get(shelf, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
    levels = [np.floor(2 * np.log2(1 + counts)).astype(np.int8).tobytes() for counts in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(levels, pa.binary())], ["shelf", "levels"])


def _scale(counts: DataFrame) -> np.ndarray:
    """How often shingles occur, by counter, as a logarithm. Always ``COUNTERS`` bytes."""
    scale = np.zeros((COUNTERS // SHELF, SHELF), np.int8)
    for row in counts.select("shelf", "counts").repartition("shelf").mapInArrow(_levels, "shelf int, levels binary").collect():
        scale[row["shelf"]] = np.frombuffer(row["levels"], np.int8)
    return scale.ravel()


def _rarest(width: int, percent: int, scale: np.ndarray):
    """The shingles under which each set meets others, with how typical its shingles are.

    A task gives each set once, so copies of one text don't crowd anywhere.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            codes, typical, rarest = [], [], [np.zeros(0, np.uint64)]
            for text in batch.column(0):
                hashes = shingle_set(text.as_py(), width)
                code = code_of(hashes)
                if not len(hashes) or code in seen:
                    continue
                seen.add(code)
                common = scale[hashes.astype(np.int64) & (COUNTERS - 1)]
                n = len(hashes)
                rarest.append(hashes[np.lexsort((hashes, common))[: n + percent * -n // 100 + 1]])
                codes.append(code)
                typical.append(int(1000 * common.mean()))
            sizes = [len(r) for r in rarest[1:]]
            columns = [np.repeat(np.array(c, np.int64), sizes) for c in (codes, typical)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate(rarest).view(np.int64))], ["code", "typical", "shingle"])

    return of


def _bitmaps(bits: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bits), np.uint64).reshape(-1, BITS // 64)


def may_link(n, m, bits: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and bitmaps allow a link."""
    apart = np.bitwise_count(bits ^ other).sum(1, dtype=np.int64)
    return (np.minimum(n, m) * (100 + percent) >= percent * (n + m)) & (apart <= n + m - 2 * least_common(n, m, percent))


def _linked(width: int, percent: int):
    def of(all_a: pa.Array, all_b: pa.Array) -> pa.Array:
        hashes, found = lru_cache(2)(lambda text: shingle_set(text, width)), []  # one text often has many pairs in a row
        for a, b in zip(all_a, all_b):
            b, a = hashes(b.as_py()), shingle_set(a.as_py(), width)
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    return F.arrow_udf(of, "boolean")


def _tile_pairs(percent: int):
    """Pairs of each tile that are still apart and may be linked. Rows arrive sorted by tile; a row is on the left (0),
    on the right (1) or on both sides (2)."""
    order = ["shingle", "band", "i", "j"]

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = rows[order].to_numpy()
        tile = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(1)])
        side, bits = rows["side"].to_numpy(), _bitmaps(rows["bits"])
        code, n, group = (rows[c].to_numpy() for c in ("code", "n", "component"))
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        begin, end = (np.searchsorted(tile[right], tile[left], which) for which in ("left", "right"))
        upto = np.cumsum(end - begin)
        at = 0
        while at < len(left):
            done = upto[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE, "right")))
            count = (end - begin)[at:stop]
            a = np.repeat(left[at:stop], count)
            b = right[np.repeat(begin[at:stop] - (upto[at:stop] - count - done), count) + np.arange(len(a))]
            near = (group[a] != group[b]) & ((n[a] < n[b]) | (n[a] == n[b]) & (code[a] < code[b])) & (100 * n[a] >= percent * n[b])
            a, b = a[near], b[near]
            near = may_link(n[a], n[b], bits[a], bits[b], percent)
            yield pd.DataFrame({"a": code[a[near]], "b": code[b[near]]})
            at = stop

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[order] == rows[order].iloc[-1]).all(axis=1)
            rest = rows[last]
            if not last.all():
                yield from pairs(rows[~last])
        if rest is not None:
            yield from pairs(rest)

    return of


def _tiles(meetings: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Rows of ``meetings`` dealt to tiles. The sets of most shingles are few and meet in one. Others go to the left
    side by band of size, to the right also in the band below."""
    band = F.floor(F.log(F.col("n").cast("double")) / (1.001 * math.log(100 / percent)))  # linked sets are one band apart at most
    sizes = meetings.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
    dealt = meetings.join(sizes, "shingle").withColumns({"band": band, "blocks": F.ceil(F.col("sets") / tile_rows)})
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("code"), "blocks"))
    few = F.col("sets") <= min(FEW, tile_rows)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    row = ["n", "code", "component", "bits"]
    zero = F.lit(0).cast("bigint")
    whole = dealt.where(few).select("shingle", zero.alias("band"), zero.alias("i"), zero.alias("j"), F.lit(2).alias("side"), *row)
    many = dealt.where(~few)
    left = many.select("shingle", "band", F.col("block").alias("i"), all_blocks.alias("j"), F.lit(0).alias("side"), *row)
    bands = many.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    right = bands.select("shingle", "band", all_blocks.alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"), *row)
    return whole.unionByName(left).unionByName(right.select(*left.columns))


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest
    ``doc_id`` that links lead to.

    Two texts are linked if ``percent`` of all their distinct shingles are in both. Null
    texts and those without words have no shingles and no links. Texts may have any length, and
    rows may repeat. A null ``doc_id`` never becomes a ``component_id``, unless its component has no
    other. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    text = F.col("text").cast("binary").alias("text")
    schema = "doc_id bigint, row_id bigint, code bigint, n bigint, bits binary, fine binary, shelf int, counts binary"
    described = stored(docs.select("doc_id", _row_id().alias("row_id"), text).mapInArrow(_describe(shingle_words), schema), "jaccard-sets")
    rows = described.where("shelf is null")
    one = F.min_by(F.struct("n", "bits", "fine"), "row_id").alias("_s")
    classes = rows.where("n > 0").groupBy("code").agg(F.min("doc_id").alias("first_id"), F.min("row_id").alias("row_id"), one)
    classes = stored(classes.select("code", "first_id", "row_id", "_s.*"), "jaccard-classes")

    rarest = _rarest(shingle_words, percent, _scale(described.where("shelf is not null")))
    met = docs.select(text).mapInArrow(rarest, "code bigint, typical bigint, shingle bigint")
    same = Window.partitionBy("shingle")
    shared = met.withColumns({"low": F.min("code").over(same), "high": F.max("code").over(same)}).where("low <> high")
    meetings = stored(shared.select(*met.columns).distinct(), "jaccard-meetings")

    @F.arrow_udf("boolean")
    def still_possible(n: pa.Array, fine: pa.Array, m: pa.Array, other: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (n, fine, m, other)))
        return pa.array([not (a and b) or bits_apart(a, b) <= n + m - 2 * least_common(n, m, percent) for n, a, m, b in rows], pa.bool_())

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that share enough. Only texts that are in a pair are read in full."""
        for side in ("a", "b"):
            large = classes.where("fine is not null").select(F.col("code").alias(side), F.col("n").alias(f"{side}_n"), F.col("fine").alias(f"{side}_fine"))
            pairs = pairs.join(large, side, "left")
        pairs = stored(pairs.where(still_possible("a_n", "a_fine", "b_n", "b_fine")).select("a", "b"), "jaccard-likely")
        sides = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
        wanted = stored(classes.join(sides, "code").select("row_id", "code"), "jaccard-wanted")
        texts = marked(docs.select(_row_id().alias("row_id"), text), wanted, "row_id").join(wanted, "row_id")
        texts = stored(texts.select("code", "text", F.monotonically_increasing_id().alias("at")), "jaccard-texts")
        one = stored(texts.groupBy("code").agg(F.min("at").alias("at")), "jaccard-places")  # rows may repeat
        for side in ("a", "b"):
            pairs = pairs.join(one.select(F.col("code").alias(side), F.col("at").alias(f"{side}_at")), side)
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("at").alias(f"{side}_at"), F.col("text").alias(f"{side}_text")), f"{side}_at")
        return stored(pairs.where(_linked(shingle_words, percent)("a_text", "b_text")).select("a", "b"), "jaccard-links")

    @F.arrow_udf("boolean")
    def possible(n: pa.Array, bits: pa.Array, m: pa.Array, other: pa.Array) -> pa.Array:
        sizes = (x.to_numpy(zero_copy_only=False) for x in (n, m))
        return pa.array(may_link(*sizes, *(_bitmaps(b.to_pylist()) for b in (bits, other)), percent))

    best = meetings.groupBy("shingle").agg(F.max_by("code", F.struct("typical", "code")).alias("b"))
    stars = meetings.join(best, "shingle").where("code <> b").select(F.col("code").alias("a"), "b").distinct()
    for side in ("a", "b"):
        stars = stars.join(classes.select(F.col("code").alias(side), F.col("n").alias(f"{side}_n"), F.col("bits").alias(f"{side}_bits")), side)
    near = stored(stars.where(possible("a_n", "a_bits", "b_n", "b_bits")).select("a", "b"), "jaccard-pairs")
    first = linked(near)

    groups = stored(components(classes.select("code"), first, "code").select("code", F.col("group_id").alias("component")), "jaccard-groups")
    grouped = meetings.select("shingle", "code").join(groups, "code")
    apart = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    still = grouped.join(apart.select("shingle"), "shingle").join(classes.select("code", "n", "bits"), "code")
    order = ["shingle", "band", "i", "j"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = _tiles(stored(still, "jaccard-apart"), percent, tile_rows).repartition(parts, *order).sortWithinPartitions(*order, "side")
    rest = stored(tiles.mapInPandas(_tile_pairs(percent), "a bigint, b bigint").distinct(), "jaccard-pairs")

    grouped = components(classes.select("code"), first.unionByName(linked(rest)), "code").select("code", "group_id")
    named = stored(classes.select("code", "first_id").join(grouped, "code"), "jaccard-named")
    heads = named.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    known = named.join(heads, "group_id").select("code", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(known, "code", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shingles of every document, and the component of similar documents that it is in."""
    return similar_documents(read_table(spark, base, "documents"))
