"""The manifest against trees built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dailymart.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(leaves, fan_out):
    """Root, and for each leaf the runs on its way up with its slot in each."""
    ways = [[] for _ in leaves]
    nodes, width = leaves, 1
    while len(nodes) > 1:
        runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for i, way in enumerate(ways):
            at = i // width
            way.append((runs[at // fan_out], at % fan_out))
        nodes, width = [digest(*run) for run in runs], width * fan_out
    return nodes[0], ways


def plain_manifest(rows, fan_out):
    """(doc_id, leaf, subroot, root, digest of all siblings) of every row."""
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r)))
    sources = []
    for row in order:
        if not sources or sources[-1][0][1] != row[1]:
            sources.append([])
        sources[-1].append(row)
    trees = [plain_tree([plain_leaf(r) for r in members], fan_out) for members in sources]
    root, tops = plain_tree([subroot for subroot, _ in trees], fan_out)
    found = []
    for members, (subroot, ways), top in zip(sources, trees, tops):
        for row, way in zip(members, ways):
            siblings = [node for run, slot in way + top for i, node in enumerate(run) if i != slot]
            found.append((row[0], plain_leaf(row), subroot, root, digest(*siblings)))
    return found


SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest int, tree string"


def made_up_rows():
    sizes = {None: 3, "web": 300, "Web": 1, "é": 17, "books": 16, "": 33, "z": 2}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)] + [(f"s{i}", 0) for i in range(20)]
    return [(n * 7919 % 1000 if n % 50 else None, s, "fr" if i % 3 else None, i, f"Text Ü {i}" if i % 5 else None) for n, (s, i) in enumerate(rows)]


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_manifest_matches_plain_trees(spark, fan_out):
    rows = made_up_rows() + [(5, "web", None, 1, "twice")] * 2
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)
    checked = manifest.verify(manifest.build_manifest(docs, fan_out=fan_out), docs).collect()
    assert sorted([tuple(r)[:5] for r in checked], key=str) == sorted(plain_manifest(rows, fan_out), key=str)
    assert all(r.verified and r.folded_root == r.root for r in checked)


def test_changed_and_missing_rows_are_found(spark):
    rows = [r for r in made_up_rows() if r[0] is not None]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    built = manifest.build_manifest(docs)
    now = docs.where("doc_id % 10 <> 3").withColumn("text", F.when(F.col("doc_id") % 10 == 4, F.upper("text")).otherwise(F.col("text")))
    for row in manifest.verify(built, now).collect():
        changed = row.doc_id % 10 == 4 and any(r[0] == row.doc_id and r[4] for r in rows)
        assert row.verified == (row.doc_id % 10 != 3 and not changed)
        assert (row.folded_root is None) == (row.doc_id % 10 == 3)


def test_empty_and_single_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(manifest.build_manifest(none), none).collect() == []
    one = spark.createDataFrame([(1, "a", None, 2, "b", 1, "x")], SCHEMA)
    [row] = manifest.verify(manifest.build_manifest(one), one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == plain_leaf((1, "a", None, 2, "b"))
    assert row.proof_sha256 == digest()
