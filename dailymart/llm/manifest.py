"""A manifest of a dataset: hash trees by which any document can be verified on its own.

Every row is a leaf. Rows of one source form a tree, and the roots of all sources another
one above them, whose root stands for the whole dataset. All trees grow together, a
level at a time, whatever their number and size:

1. Nodes are numbered within their tree. A node's siblings have numbers that follow from its
   own, so one equijoin brings each node the digests of its siblings.
2. The first node of each run then has all it takes to give out the parent.

With a document's siblings on every level, the root can be computed again from the
document alone. These proofs are put together from the root down: a node shares
all of its parent's proof, so the long proofs are joined to few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailymart.llm.stored import stored

FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(*parts: Column) -> Column:
    """Digest of the parts joined together, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256))


def as_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the text; ``-`` for null."""

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return sha256(*map(field, columns))


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number, in order of column ``tree``), ``size`` (its rows) and ``at``
    (the row's number in it, by ``order``).

    Sorted rows are counted by task, and the counts of earlier tasks added, so no tree has
    to fit in one task.
    """
    spread = rows.repartitionByRange(F.col(tree), *order).sortWithinPartitions(tree, *order)
    place = F.monotonically_increasing_id()
    placed = stored(spread.withColumns({"_part": F.shiftright(place, 33), "_row": place.bitwiseAND((1 << 33) - 1)}), "manifest-order")
    parts = placed.groupBy("_part", tree).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tasks = parts.groupBy("_part").agg(F.sum("_rows").alias("_rows"))  # one row for each task
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    parts = parts.join(F.broadcast(tasks), "_part").withColumn("_first", F.col("_first") + F.col("_before"))
    trees = parts.groupBy(F.col(tree).alias("_tree")).agg(F.min("_first").alias("_begin"), F.sum("_rows").alias("size"))
    known = parts.join(trees, F.col(tree).eqNullSafe(F.col("_tree"))).select(F.col("_part").alias("_p"), "_tree", "_before", "_begin", "size")
    joined = placed.join(known, (F.col("_part") == F.col("_p")) & F.col(tree).eqNullSafe(F.col("_tree")))
    others = [c for c in rows.columns if c != tree]
    return joined.select(*others, F.col("_begin").alias("tree"), "size", (F.col("_before") + F.col("_row") - F.col("_begin")).alias("at"))


def with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` (``tree``, ``size``, ``at``, ``digest``) with ``siblings``: the others of each run, in order."""
    slot = F.col("at") % fan_out
    if fan_out == 2:
        sibling = F.array(F.col("at").bitwiseXOR(F.lit(1)))
    else:
        shifts = F.sequence(F.lit(1), F.lit(fan_out - 1))
        sibling = F.transform(shifts, lambda shift: F.col("at") - slot + (slot + shift) % fan_out)
    given = nodes.select("tree", "size", F.struct("at", "digest").alias("sibling"), F.explode(sibling).alias("at"))
    given = given.where(F.col("at") < F.col("size")).drop("size")
    found = nodes.join(given, ["tree", "at"], "left").groupBy("tree", "at", "size", "digest")
    ordered = F.transform(F.array_sort(F.collect_list("sibling")), lambda s: s["digest"])
    return found.agg(ordered.alias("siblings"))


def parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The next level: the first node of each run gives out the digest of the whole run."""
    children = F.array_join(F.transform(F.concat(F.array("digest"), "siblings"), as_hex), "")
    first = nodes.where(F.col("at") % fan_out == 0)
    upper = F.ceil(F.col("size") / fan_out)
    return first.select("tree", upper.alias("size"), F.floor(F.col("at") / fan_out).alias("at"), sha256(children).alias("digest"))


@dataclass
class Forest:
    """Numbered ``leaves`` of one or more trees, and their nodes with siblings, level by level from the leaves up."""

    leaves: DataFrame
    levels: list[DataFrame]


@dataclass
class Manifest:
    """The trees of all sources, and the one whose leaves are their roots."""

    sources: Forest
    dataset: Forest
    fan_out: int


def _grow(leaves: DataFrame, fan_out: int) -> Forest:
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves.select("tree", "size", "at", "digest")
    while True:
        levels.append(stored(with_siblings(nodes, fan_out), "manifest-nodes"))
        if largest <= 1:
            return Forest(leaves, levels)
        nodes = parents(levels[-1].where("size > 1"), fan_out)
        largest = -(-largest // fan_out)


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the node that each tree ends in."""
    tops = [level.where("size = 1").select("tree", "digest") for level in levels]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, source: str = "source", fan_out: int = FAN_OUT) -> Manifest:
    """Hash trees over all rows of ``docs``, whose ``columns`` are what a leaf covers.

    Leaves are in order of ``doc_id``, and of their digests where it repeats, so the order of
    rows never matters; null ids and a null source come first. Columns that aren't named
    don't count. An empty table gives a manifest without nodes.
    """
    rows = docs.select("doc_id", F.col(source).alias("source"), leaf_digest(columns).alias("digest"))
    sources = _grow(stored(numbered(rows, "source", ["doc_id", "digest"]), "manifest-leaves"), fan_out)
    tops = _roots(sources.levels).select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "digest")
    return Manifest(sources, _grow(stored(numbered(tops, "all", ["source_tree"]), "manifest-sources"), fan_out), fan_out)


def _proofs(levels: list[DataFrame], crowns: DataFrame, fan_out: int) -> DataFrame:
    """``tree``, ``at`` and ``proof`` of the nodes of the lowest level, with what ``crowns`` says of each tree.

    ``proof`` holds, for each level up to the root, how many siblings stand before the node, and all siblings.
    """
    known, found = [c for c in crowns.columns if c not in ("tree", "proof")], None
    for level in reversed(levels):
        proofs = level.where("size = 1").join(crowns, "tree").select("tree", "at", "proof", *known)
        if found is not None:
            step = F.struct((F.col("at") % fan_out).cast("int").alias("before"), "siblings")
            lower = level.where("size > 1").select("tree", "at", F.floor(F.col("at") / fan_out).alias("_upper"), step.alias("_step"))
            above = found.withColumnRenamed("at", "_upper")
            joined = lower.join(above, ["tree", "_upper"]).select("tree", "at", F.concat(F.array("_step"), "proof").alias("proof"), *known)
            proofs = proofs.unionByName(joined)
        found = proofs
    return found


def proofs(manifest: Manifest) -> DataFrame:
    """``tree``, ``at``, ``proof``, ``subroot`` and ``root`` for each leaf of the manifest."""
    none = F.array().cast("array<struct<before:int,siblings:array<binary>>>").alias("proof")
    root = _roots(manifest.dataset.levels).select("tree", none, F.col("digest").alias("root"))
    tops = _proofs(manifest.dataset.levels, root, manifest.fan_out)
    crowns = manifest.dataset.leaves.join(tops, ["tree", "at"]).select(F.col("source_tree").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return _proofs(manifest.sources.levels, crowns, manifest.fan_out)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give."""

    def upper(lower: Column, step: Column) -> Column:
        siblings, before = step["siblings"], step["before"]
        run = F.concat(F.slice(siblings, F.lit(1), before), F.array(lower), F.slice(siblings, before + 1, F.size(siblings)))
        return sha256(F.array_join(F.transform(run, as_hex), ""))

    return F.when(digest.isNotNull(), F.aggregate(proof, digest, upper))


def verify(manifest: Manifest, docs: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Every row that the manifest records, held against ``docs`` as they are now.

    Returns ``doc_id``, the recorded ``leaf``, ``subroot`` (its source), ``root`` (the dataset),
    ``proof_sha256`` (digest of all siblings up to the root), ``folded_root`` (from the present row and
    the recorded siblings) and ``verified``. A row that is gone has a null ``folded_root`` and isn't
    verified. Where a ``doc_id`` repeats, a recorded row is verified if any present row equals it.
    """
    leaves = manifest.sources.leaves.select("doc_id", "digest", "tree", "at")
    present = stored(docs.select(F.col("doc_id").alias("_id"), leaf_digest(columns).alias("_now")), "manifest-check").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_now"))
    kept = leaves.join(present, same, "left_semi").withColumn("now", F.col("digest"))
    changed = leaves.join(present, same, "left_anti")
    strange = present.join(leaves, same, "left_anti").groupBy("_id").agg(F.min("_now").alias("now"))
    changed = changed.join(strange, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    held = stored(kept.unionByName(changed), "manifest-check").join(proofs(manifest), ["tree", "at"])
    siblings = F.flatten(F.transform("proof", lambda step: step["siblings"]))
    return held.select(
        "doc_id",
        as_hex(F.col("digest")).alias("leaf"),
        as_hex(F.col("subroot")).alias("subroot"),
        as_hex(F.col("root")).alias("root"),
        F.sha2(F.array_join(F.transform(siblings, as_hex), "").cast("binary"), 256).alias("proof_sha256"),
        as_hex(fold(F.col("now"), F.col("proof"))).alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
