"""Personal data against Python's regular expressions. All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from dailymart.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    double = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text):
    found = [
        (m.start(), k, m.end())
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return sorted(found)


def made_up_texts(n):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", " ", "é", "1", "25", "255.1.2.3", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
             "4111111111111112", "+1 (234) 555-0100", "+", "(", ")", "_", "😀", "\n", "%"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


def test_formats_match_the_patterns(spark):
    texts = [*made_up_texts(1500), None, "", "7" * 30_000, "a" * 30_000, "a.b@c" + ".d" * 9000, "1.2.3.4 " * 700, "- " * 9000 + "+1" + " " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for doc_id, text, spans in docs.select("doc_id", "text", pd.format_spans(F.coalesce("text", F.lit("")))).collect():
        assert [tuple(s) for s in spans] == plain_spans(text), text and text[:100]


def test_values_after_trusted_labels_are_found(spark):
    rows = [(i, f"Write to é mail: user{i}@made-up.example or call.", "x") for i in range(8)]
    rows += [(100, 'é mail: "user at made-up" fine', "x"), (101, "time: later then", "x"), (None, "mail = handle_77", "x"), (None, "mail = handle_77", "x")]
    rows += [(200 + i, f"time: word{i}", None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    found = pd.personal_data(docs, "found").collect()
    assert len(found) == len(rows)
    context = sorted((r.doc_id or 0, r.text[s.start : s.end]) for r in found for s in r.found if s["rank"] == 4)
    assert context == [(0, "handle_77"), (0, "handle_77"), (100, "user")]
    masked = {r.doc_id: r for r in pd.mask_personal_data(docs).collect()}
    assert masked[3].text == "Write to é mail: <email> or call." and masked[3].spans == "x"
    assert masked[101].text == "time: later then" and masked[None].text == "mail = <context>"


def test_masks_of_overlapping_spans_and_lengths(spark):
    docs = spark.createDataFrame([(1, "é +12 345 234.5.6.7 z", 99), (2, None, 5), (3, "", 0)], "doc_id bigint, text string, n_chars bigint")
    rows = {r.doc_id: r for r in pd.mask_personal_data(docs).collect()}
    assert rows[1].text == "é <phone> z" and rows[1].n_chars == len(rows[1].text)
    assert (rows[2].text, rows[2].n_chars, rows[3].text) == (None, 5, "")
    assert pd.mask_personal_data(docs.limit(0)).count() == 0


def test_running_totals_cross_blocks(spark):
    numbers = [[], [5], list(range(1000)), [1] * 129]
    docs = spark.createDataFrame([(n,) for n in numbers], "n array<int>")
    for n, totals in docs.select("n", pd.running_totals(F.col("n"), 16)).collect():
        assert totals == [sum(n[: i + 1]) for i in range(len(n))]


def test_words_before_known_data_lead_to_unknown_data(spark):
    """All numbers are made up for the test."""
    rows = [(i, f"Please call me at +1 (234) 555-010{i} today.") for i in range(8)]
    rows += [(100, "Or call me at 555 01 99 tonight."), (101, "We met in room 5550199 then."), (102, "call me at noon")]
    rows += [(200 + i, f"It was built in room {1000 + i} then.") for i in range(20)]
    long = "x7" * 5000
    rows += [(300, f"call me at {long}")]
    docs = spark.createDataFrame([(*r, "i", "h", "a") for r in rows], "doc_id bigint, text string, _id string, _hash string, _added string")
    found = pd.personal_data(docs, "found").collect()
    context = {r.doc_id: r.text[s.start : s.end] for r in found for s in r.found if s["rank"] == 4}
    assert context == {100: "555 01 99", 300: long}
    masked = {r.doc_id: r for r in pd.mask_personal_data(docs).collect()}
    assert masked[100].text == "Or call me at <context> tonight."
    assert tuple(masked[101]) == (101, rows[9][1], "i", "h", "a")
