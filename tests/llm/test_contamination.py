"""Benchmark hits against a search that compares every window with every item."""

import random
import re

from dailymart.llm import contamination


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_hits(text, items, width):
    own, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        other = plain_words(passage)
        size = min(width, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def made_up_tables(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "B", "c1", "é", "dd"]) for _ in range(n))
    items = [(i, some(rng.randint(1, 12))) for i in range(12)] + [(None, "null id here"), (3, None), (4, ""), (1, "a b a b"), (1, "a b a b")]
    docs = [(i, some(rng.randint(0, 60)), "x") for i in range(80)] + [(90, None, None), (91, "Null-ID, here!", "x"), (None, "a", "x")]
    return items, docs, spark.createDataFrame(items, "item_id bigint, text string"), spark.createDataFrame(docs, "doc_id bigint, text string, hits string")


def test_hits_match_brute_force_in_one_block_or_many(spark):
    items, docs, benchmark, table = made_up_tables(spark)
    expected = sorted((i or -1, *plain_hits(t, items, 5)) for i, t, _ in docs)
    for block_bytes in (1 << 20, 60):
        found = contamination.benchmark_hits(table, benchmark, "h", 5, block_bytes).collect()
        got = sorted((r.doc_id or -1, r.h.n_words, sum(r.h.ends) - sum(r.h.starts), r.h["items"]) for r in found)
        assert got == expected


def test_documents_are_dropped_or_cut(spark):
    passage = " ".join(f"word{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    little = "Before, " + passage.upper() + "! After" + " filler" * 400
    docs = spark.createDataFrame([(1, f"x {passage} y", 7), (2, little, 7), (3, None, 7)], "doc_id bigint, text string, hits int")
    kept = {r.doc_id: r for r in contamination.drop_contaminated(docs, benchmark).collect()}
    assert sorted(kept) == [2, 3] and kept[2].text == little and kept[2].hits == 7
    cut = {r.doc_id: r.text for r in contamination.cut_contaminated(docs, benchmark).collect()}
    assert cut == {1: "x  y", 2: "Before, ! After" + " filler" * 400, 3: None}


def test_empty_tables(spark):
    _, _, benchmark, table = made_up_tables(spark)
    assert contamination.drop_contaminated(table.limit(0), benchmark).count() == 0
    assert contamination.drop_contaminated(table, benchmark.limit(0)).count() == table.count()
