"""Repeated strings against a dictionary of all strings, and the suffix order against a plain sort."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from dailymart.llm import suffix_dedup


def plain_cut(docs):
    """(kept bytes, removed bytes, runs) of each text, from every string of 100 bytes."""
    seen, out = set(), {}
    for doc_id, text in sorted((i, (t or "").encode()) for i, t in docs):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            string = text[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(string)
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[doc_id] = kept, sum(gone), (b"\x00" + bytes(gone)).count(b"\x00\x01")
    return out


def made_up_texts(rng, n):
    """Invented words with shared passages, copies, a line that many have, and loops."""
    prose = lambda k: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(k))
    passages, line = [prose(rng.randint(10, 60)) for _ in range(6)], prose(25)
    texts = [None, "", "short", "a" * 500, "ab" * 300, passages[0], passages[0]]
    for _ in range(n):
        parts = [prose(rng.randint(0, 40)), rng.choice(passages), prose(rng.randint(0, 9)), line, prose(5), rng.choice(["", "x " * 90])]
        rng.shuffle(parts)
        texts.append(" ".join(parts[: rng.randint(1, 6)]))
    return texts + texts[-5:]


def test_suffixes_are_in_order():
    rng = random.Random(11)
    for letters in ("ab", "a", "abcdefgh\x00\xff"):
        for _ in range(30):
            text = "".join(rng.choices(letters, k=rng.randint(1, 90))).encode("latin-1")
            order = suffix_dedup.suffix_order(np.frombuffer(text, np.uint8)).tolist()
            assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_each_string_is_in_one_context():
    for text in filter(None, made_up_texts(random.Random(13), 30)):
        text, anchor_of = text.encode(), {}
        start, end, grams = suffix_dedup.contexts(text)
        inside = [(a + k, gram) for a, b, gram in zip(start.tolist(), end.tolist(), grams.tolist()) for k in range(b - a - 99)]
        assert [at for at, _ in inside] == list(range(len(text) - 99))
        assert all(anchor_of.setdefault(text[at : at + 100], gram) == gram for at, gram in inside)
        assert not len(start) or (end - start).max() < 2 * suffix_dedup.LENGTH


def test_sorting_many_contexts_takes_little_memory():
    rng = np.random.default_rng(14)
    batches = [pd.DataFrame({"gram": 250 * k + np.arange(2000) // 8, "doc_id": np.arange(2000), "start": 0, "bytes": [rng.bytes(130) for _ in range(2000)]}) for k in range(16)]
    tracemalloc.start()
    assert sum(map(len, suffix_dedup._sorted_repeats(iter(batches)))) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20


@pytest.mark.parametrize("crowd", [4096, 3])
def test_cuts_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rng = random.Random(12)
    rows = list(zip(rng.sample(range(5000), 87), made_up_texts(rng, 75)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, start int")
    found = {r.doc_id: (bytes(r.k.bytes), r.k.n_removed, r.k.n_spans) for r in suffix_dedup.without_repeats(docs, "k").collect()}
    assert found == plain_cut(rows)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.kept.n_removed) for r in suffix_dedup.without_repeats(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0
