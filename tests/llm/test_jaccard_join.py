"""The similarity join against a comparison of all pairs."""

import os
import random

import numpy as np

from dailymart.llm import jaccard_join
from dailymart.session import shared_dir


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_components(rows):
    """(doc_id, size of the set, smallest reachable doc_id) for rows of (doc_id, text)."""
    sets, root = [plain_set(text) for _, text in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if common and 100 * common >= 85 * (len(a) + len(b) - common):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        known = [x for x in (least.get(find(i)), doc_id) if x is not None]
        least[find(i)] = min(known, default=None)
    return [(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)]


def made_up_texts(rng, families=12, versions=12):
    """Versions of invented texts, edited again and again, so that links form chains; many share a passage."""

    def word():
        return "".join(rng.choices("abcdef", k=4))

    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "A b c\td", "a b c d e"]
    for _ in range(families):
        words = [word() for _ in range(rng.choice([8, 30, 120, 700]))]
        if rng.random() < 0.7:
            words += passage
        for _ in range(versions):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.3:
                words = words + words[: len(words) // 12]
    return texts


def as_table(spark, rows):
    docs = [(doc_id, text, b"x", 1) for doc_id, text in rows]
    return spark.createDataFrame(docs, "doc_id bigint, text string, code binary, n int")


def test_components_match_all_pairs(spark):
    rng = random.Random(6)
    texts = made_up_texts(rng)
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    rows += rows[:30] + [(None, texts[20]), (None, "no other has this text"), (None, None)]
    got = jaccard_join.similar_documents(as_table(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_components(rows), key=str)
    assert len({r.component_id for r in got}) < len(texts) / 2


def test_small_tiles_join_the_same_sets(spark):
    rng = random.Random(7)
    rows = list(enumerate(made_up_texts(rng, 4, 25)))
    got = jaccard_join.similar_documents(as_table(spark, rows), tile_rows=3).collect()
    assert sorted(map(tuple, got)) == sorted(plain_components(rows))


def test_empty_table(spark):
    assert jaccard_join.similar_documents(as_table(spark, [])).collect() == []
    [row] = jaccard_join.similar_documents(as_table(spark, [(3, None)])).collect()
    assert tuple(row) == (3, 0, 3)


def stored_bytes(spark):
    root = shared_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files if "jaccard" in at)


def test_intermediate_tables_are_smaller_than_the_texts(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdef", k=4)) for _ in range(300)) for _ in range(2000)]
    before = stored_bytes(spark)
    assert jaccard_join.similar_documents(as_table(spark, list(enumerate(texts)))).count() == 2000
    assert stored_bytes(spark) - before < sum(map(len, texts))


def test_long_texts_with_common_passages_are_not_compared_in_full(spark, monkeypatch):
    rng = random.Random(9)
    passages = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(100)) for _ in range(60)]
    texts = [" ".join(rng.sample(passages, 30)) for _ in range(40)]
    texts.append(texts[0] + " and an end")
    read, stored = [], jaccard_join.stored

    def counted(df, label):
        table = stored(df, label)
        if label == "jaccard-texts":
            read.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    rows = list(enumerate(texts))
    got = jaccard_join.similar_documents(as_table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_components(rows))
    assert sum(read) == 2


def test_bitmaps_never_differ_in_more_than_the_sets_do():
    rng = np.random.default_rng(10)
    for n, m in ((1100, 1000), (1500, 2100), (5000, 5000)):
        common, a, b = (rng.integers(0, 1 << 63, k).astype(np.uint64) for k in (900, n - 900, m - 900))
        a, b = np.r_[common, a], np.r_[common, b]
        bits = [jaccard_join.fine_bitmap(x) or jaccard_join.bitmap(x) for x in (a, b)]
        assert (n + m - 1800) / 3 < jaccard_join.bits_apart(*bits) <= n + m - 1800
