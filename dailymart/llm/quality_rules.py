"""Quality rules: clean a text line by line, then judge what is left of it.

Lines go if they are navigation, boilerplate, or more marks than words. A document
goes if it is too short, repeats itself too much, or loses too much of its text with its
bad lines. Everything is an expression on one row, so documents never meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm.columns import spare_name
from dailymart.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document that keeps less of its characters than this is not worth keeping.
MIN_KEPT_PERCENT = 50

#: A navigation line has a bar for every so many words, or more.
WORDS_PER_BAR = 4
#: A line with symbols or shouting at every so many words, or more, is no prose.
WORDS_PER_MARK = 3
MARKS = r"[#*$%&<>]++|!!++"
#: A longer line with fewer distinct words than this says one thing over and over.
REPEATING_LINE_WORDS = 10
MIN_DISTINCT_PERCENT = 30
#: Fewer words than this without a mark at the end are a menu entry or a heading.
SENTENCE_WORDS = 4
SENTENCE_END = r"[.!?:;,\"')\]\u2026\u201d\u00bb]$"
#: Starts of lines, in lower case, that licences and site furniture are made of.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "copyright",
    "licensed under",
    "log in",
    "permission is hereby granted",
    "privacy policy",
    "read more",
    "share this",
    "sign up",
    "skip to content",
    "subscribe to",
    "terms of use",
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(text_words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        # Windows by hash and place: equal ones stand side by side.
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda p, k, x: x["h"].eqNullSafe(F.get(p, k)["h"])
        twice = lambda p: F.filter(p, lambda x, k: same(p, k - 1, x) | same(p, k + 1, x))
        places = F.sort_array(F.transform(_let(pairs, twice), lambda x: x["i"]))
        steps = lambda at: F.transform(at, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - i, F.lit(size))))
        return F.aggregate(_let(places, steps), F.lit(0), lambda total, n: total + n)

    starts = F.sequence(F.lit(0), F.size(text_words) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(text_words, i + k) for k in range(size))))
    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(F.size(text_words) > size, _let(hashes, some)).otherwise(0)


def is_prose(line: Column) -> Column:
    """Whether a line passes the rules. Blank lines do."""

    def rules(w: Column) -> Column:
        n = F.size(w)
        bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
        start = F.lower(F.btrim(line, F.lit(SPACES)))
        return (n == 0) | ~(
            ((bars > 0) & (bars * WORDS_PER_BAR >= n))
            | (F.regexp_count(line, F.lit(MARKS)) * WORDS_PER_MARK >= n)
            | ((n >= REPEATING_LINE_WORDS) & (F.size(F.array_distinct(w)) * 100 < n * MIN_DISTINCT_PERCENT))
            | ((n < SENTENCE_WORDS) & ~start.rlike(SENTENCE_END))
            | F.array_contains(F.array(*(F.startswith(start, F.lit(b)) for b in BOILERPLATE)), True)
        )

    return _let(words(line), rules)


def measured(docs: DataFrame, column: str = "rules") -> DataFrame:
    """``docs`` with a struct ``column``: counts over the text, its ``prose`` (the text
    without bad lines), ``base_failed`` and ``kept``, the verdict.

    Null and empty texts have no words and fail. Each row is judged on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
        )

    def lines(all_lines: Column) -> Column:
        worded = F.filter(all_lines, lambda line: F.btrim(line, F.lit(SPACES)) != "")
        return F.struct(
            _let(worded, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("bigint").alias("n_dup_lines"),
            F.array_join(F.filter(all_lines, is_prose), "\n").alias("prose"),
        )

    def verdict(both: Column) -> Column:
        c, t = both["counts"], both["lines"]
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
        enough = 100 * F.length(t["prose"]) >= MIN_KEPT_PERCENT * F.length(text)
        names = ("n_words", "word_chars", "n_symbols", "n_repeat_words")
        return F.struct(
            *(c[name].alias(name) for name in names),
            t["n_dup_lines"].alias("n_dup_lines"),
            t["prose"].alias("prose"),
            failed.alias("base_failed"),
            (~failed & enough).alias("kept"),
        )

    both = F.struct(_let(words(text), counts).alias("counts"), _let(F.split(text, "\n", -1), lines).alias("lines"))
    return docs.withColumn(column, _let(both, verdict))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their bad lines taken out of ``text``."""
    rules = spare_name(docs, "rules")
    return measured(docs, rules).where(F.col(rules)["kept"]).withColumn("text", F.col(rules)["prose"]).drop(rules)


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = measured(read_table(spark, base, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return found.select("doc_id", *(F.col("rules")[name].alias(name) for name in names))
