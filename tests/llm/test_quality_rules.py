"""Quality rules against a plain count over each text."""

import random
import re
from collections import Counter

from dailymart.llm import quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def made_up_texts(n):
    rng = random.Random(9)
    parts = ["a", "b", "é", "c#", "d", "|", "\t", "\n", "\n", " ", "&&", "word", "\x1c", "x"]
    some = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)]
    words = [f"w{i}" for i in range(400)]
    return some + [" ".join(rng.choices(words, k=rng.randint(5, 3000)) + words[: rng.randint(0, 9)]) for _ in range(40)]


def test_counts_match(spark):
    texts = [None, "", " \n ", "a b c d e a b c d e", "z " * 20_000, *made_up_texts(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for row in quality_rules.measured(docs, "r").collect():
        got = (row.r.n_words, row.r.word_chars, row.r.n_symbols, row.r.n_dup_lines, row.r.n_repeat_words, row.r.base_failed)
        assert got == plain_counts(row.text), row.text and row.text[:200]
        assert not (row.r.base_failed and row.r.kept)


def test_bad_lines_go_and_prose_stays(spark):
    prose = "The rain had stopped before noon, and the market filled again.\nPeople came back to their stalls."
    menu = "Home | News | Sport | Weather | Travel | Contact"
    shout = "BUY!! NOW!! CHEAP!! BEST!! PRICE!! TODAY!!"
    docs = spark.createDataFrame(
        [(1, f"{menu}\n{prose}\nRead more about it here.\nSee also", 7), (2, "\n".join([menu, shout] * 3 + [prose]), 7), (3, prose, 7), (3, prose, 7), (None, None, 7)],
        "doc_id bigint, text string, rules int",
    )
    kept = sorted((r.doc_id, r.text, r.rules) for r in quality_rules.clean_documents(docs).collect())
    assert kept == [(1, prose, 7), (3, prose, 7), (3, prose, 7)]
    assert quality_rules.clean_documents(docs.limit(0)).count() == 0
