"""SimHash near-duplicates: fingerprints that differ in a few bits are linked.

Two halves:

1. A 64-bit fingerprint for each text, one Arrow batch at a time.
2. A Hamming-distance self-join of the *distinct* fingerprints over a
   Gray-order hierarchical index. A node of the index is a pattern of bits that
   all fingerprints below it share, with the mask saying which bits those are.

   - The upper nodes are keys that Spark shuffles on. With ``max_bits`` allowed
     differences, the free bits are cut into ``max_bits + 1`` blocks; two linked
     fingerprints agree on one block at least, so they meet below the node that
     fixes this block. A node with too many fingerprints is cut again along its
     remaining free bits until every node fits a task. Distinct fingerprints run
     out of free bits, so this always ends, however dense a group of copies is.
   - Inside a task, the fingerprints of a node are sorted by Gray rank, which
     puts similar patterns side by side, and runs of neighbours are factored
     into further nodes. A search adds up the differences on the way down and
     drops a whole subtree once they exceed ``max_bits``.

Links leave a task as a star on one fingerprint of each linked group, never as
all pairs, and connected components join the stars across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.operators.graph import components
from dailymart.session import cut_lineage
from dailymart.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
NODE_ROWS = 8192  # fingerprints of one node that a task searches together
FANOUT = 8
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if over half of the shingles' hashes set it.

    A-Z count as lower case, words end at ASCII white space, and repeated
    shingles count each time. A text shorter than a shingle is one shingle; a
    text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255  # sums of 255 bits fit a byte
        total += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        total += bits[whole:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as the signed BIGINT with the same bits."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return of(text.cast("binary"))


def cut_masks(masks: np.ndarray, parts: int) -> np.ndarray:
    """For each mask of fixed bits, ``parts`` masks that each fix one more block of the free bits."""
    free = np.unpackbits(~masks.astype("<u8").reshape(-1, 1).view(np.uint8), axis=1, bitorder="little")
    rank = np.cumsum(free, axis=1) - 1
    block = rank * parts // np.maximum(free.sum(1, dtype=np.int64)[:, None], 1)
    cut = [np.packbits(free * (block == k), axis=1, bitorder="little").view("<u8")[:, 0] | masks for k in range(parts)]
    return np.stack(cut, 1)


def _cut(mask: Column, parts: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(masks: pd.Series) -> pd.Series:
        known, at = np.unique(masks.to_numpy(np.int64), return_inverse=True)
        children = cut_masks(known.view(np.uint64), parts).view(np.int64)
        return pd.Series([children[i] for i in at])

    return of(mask)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``root`` holds the smallest member of each group."""
    while True:
        ra, rb = root[a], root[b]
        if not (apart := ra != rb).any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def link_codes(group: np.ndarray, codes: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Link codes of equal ``group`` that differ in ``max_bits`` bits or fewer.

    Returns (code, head) pairs: a star on one head for each set of codes that
    links connect. Codes without a link are left out.
    """
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    n = len(codes)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    owner = np.cumsum(np.r_[False, group[1:] != group[:-1]])

    # From the leaves up: where a node's children begin, its last code, its shared bits.
    levels = [(np.arange(n + 1), np.arange(n), np.full(n, ~np.uint64(0)), codes)]
    low = high = codes
    of = owner
    while len(of) > len(first):
        begin = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(begin, np.diff(np.r_[begin, len(of)]))
        start = np.flatnonzero(place % FANOUT == 0)
        low, high = np.bitwise_and.reduceat(low, start), np.bitwise_or.reduceat(high, start)
        shared = low | ~high
        last = levels[-1][1][np.r_[start[1:], len(of)] - 1]
        levels.append((np.r_[start, len(of)], last, shared, low))
        of = of[start]

    root = np.arange(n)
    widest = int(np.diff(np.r_[first, n]).max())
    step = max(1, PAIRS_AT_ONCE // widest)
    for at in range(0, n, step):
        query = np.arange(at, min(n, at + step))
        node = owner[query]
        apart = np.zeros(len(query), np.int64)
        known = np.zeros(len(query), np.uint64)  # bits that upper nodes have compared
        for depth in range(len(levels) - 1, -1, -1):
            children, last, shared, pattern = levels[depth]
            apart = apart + np.bitwise_count((codes[query] ^ pattern[node]) & shared[node] & ~known)
            keep = (apart <= max_bits) & (last[node] > query)
            query, node, apart = query[keep], node[keep], apart[keep]
            if depth:
                count = children[node + 1] - children[node]
                known = np.repeat(shared[node], count)
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                node = np.repeat(children[node], count) + offset
                query, apart = np.repeat(query, count), np.repeat(apart, count)
        _merge(root, query, node)
    linked = np.flatnonzero(root != np.arange(n))
    return codes[linked], codes[root[linked]]


def _search(max_bits: int):
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by node; the last node of a batch may go on in the next."""
        rest: pd.DataFrame | None = None

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            node = rows.groupby(["mask", "pattern"], sort=False).ngroup().to_numpy()
            a, b = link_codes(node, rows["code"].to_numpy(np.int64).view(np.uint64), max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            if batch.empty:
                continue
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            open_node = (rows["mask"] == rows["mask"].iat[-1]) & (rows["pattern"] == rows["pattern"].iat[-1])
            rest = rows[open_node]
            if not open_node.all():
                yield links(rows[~open_node])
        if rest is not None:
            yield links(rest)

    return of


def hamming_links(codes: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct BIGINT ``code`` values of
    ``codes`` whenever a chain of steps of ``max_bits`` or fewer bits does."""
    spark = codes.sparkSession
    first = cut_masks(np.zeros(1, np.uint64), max_bits + 1)[0].view(np.int64).tolist()
    masked = F.col("code").bitwiseAND(F.col("mask")).alias("pattern")
    nodes = codes.select("code", F.explode(F.array(*map(F.lit, first))).alias("mask")).select("mask", masked, "code")
    settled = None
    while True:
        crowded = nodes.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > node_rows)
        crowded = cut_lineage(crowded.drop("n"))
        if crowded.isEmpty():
            break
        small = nodes.join(crowded, ["mask", "pattern"], "left_anti")
        settled = small if settled is None else settled.unionByName(small)
        finer = nodes.join(crowded, ["mask", "pattern"]).select("code", F.explode(_cut(F.col("mask"), max_bits + 1)).alias("mask"))
        nodes = cut_lineage(finer.select("mask", masked, "code").distinct())
    nodes = nodes if settled is None else settled.unionByName(nodes)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.repartition(parts, "mask", "pattern").sortWithinPartitions("mask", "pattern")
    return dealt.mapInPandas(_search(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``code`` (the fingerprint's bits as
    BIGINT) and ``component_id``, the smallest ``doc_id`` that links lead to.

    Null and empty texts have fingerprint 0 and are linked like any other. A
    null ``doc_id`` never becomes a ``component_id``, unless its component has no
    other. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    coded = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("code")))
    codes = cut_lineage(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    grouped = components(codes.select("code"), hamming_links(codes.select("code"), max_bits), "code")
    named = codes.join(grouped.select("code", "group_id"), "code")
    heads = named.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    return coded.join(named.join(heads, "group_id").select("code", "component_id"), "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are copies of one document, of which one row
    stays. Rows without a ``doc_id`` all stay, as nothing tells them apart.
    """
    heads = near_duplicates(docs, shingle_words, max_bits).select(F.col("component_id").alias("doc_id")).distinct()
    kept = docs.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
