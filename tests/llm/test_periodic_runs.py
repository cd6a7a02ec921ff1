"""Periodic runs against a comparison of all places for every period."""

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from dailymart.llm import periodic_runs as runs


def plain_runs(words):
    """(start, length, period) of every run, from the definition."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            long = len(stretch) >= max(24, 3 * period)
            if long and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapse(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(rng):
    """Units of one to thirty invented words, each said up to nine times, cut anywhere."""
    words = []
    while rng.random() < 0.8:
        unit = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 30))]
        words += unit * rng.randint(1, 9) + [rng.choice("ax")]
        words = words[: len(words) - rng.randint(0, 3)]
    return words


def as_bytes(texts):
    return [[w.encode() for w in words] for words in texts]


def test_runs_match_the_definition():
    rng = random.Random(3)
    total = 0
    for _ in range(40):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 30))] + [[], ["one"]]
        for words, found in zip(texts, runs.find_runs(as_bytes(texts))):
            expected = plain_runs(words)
            assert [tuple(run) for run in found.tolist()] == expected
            total += len(expected)
    assert total > 1000


def test_extensions_match_a_comparison_word_by_word():
    rng = np.random.default_rng(4)
    words = np.r_[rng.integers(1, 3, 400), np.tile(rng.integers(1, 3, 7), 50), 9]
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    expected = []
    for x, y in zip(a, b):
        n = 0
        while max(x, y) + n < len(words) and words[x + n] == words[y + n]:
            n += 1
        expected.append(n)
    assert runs.Extensions(words).of(a, b).tolist() == expected


def test_long_texts_are_searched_whole():
    unit = [str(i).encode() for i in range(20_000)]
    [found] = runs.find_runs([[b"start", *unit, *unit, *unit[:-1], *unit[:-1], b"end"]])
    assert found.tolist() == []  # the third round lacks a word
    [found] = runs.find_runs([[b"start", *unit * 3, b"end", *[b"na"] * 300_000]])
    assert found.tolist() == [[1, 60_000, 20_000], [60_002, 300_000, 1]]


def test_table_with_odd_rows(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "na " * 24, "na " * 23, "a\tB\n" * 12 + "c", "é è " * 30] + [" ".join(made_up_words(rng)) for _ in range(40)]
    rows = [(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found string, runs int")
    got = sorted(((r.doc_id or -1, [tuple(x) for x in r.runs], r.collapsed, r.best and tuple(r.best)) for r in
                  runs.periodic_runs(docs).withColumn("best", runs.strongest(F.col("runs"))).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        found = plain_runs(words)
        best = min(found, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        expected.append((doc_id or -1, found, plain_collapse(words, found), best))
    assert got == sorted(expected, key=str)

    collapsed = runs.collapse_runs(docs)
    assert collapsed.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in collapsed.where("doc_id in (1, 2, 3, 4, 5)").collect()}
    assert texts == {(1, ""), (2, " \n\t"), (3, "na"), (4, "na " * 23), (5, "a B c")}
    assert runs.periodic_runs(docs.limit(0)).collect() == []
