"""Toxicity: ordinal regression from words to grades of severity.

The model is a cumulative-link one: each word has one weight, shared by all grades,
and each grade has a threshold that the sum of weights must pass. The chances of passing
the thresholds add up to the expected severity.

Labels only say whether a text is toxic. For training, toxic texts are graded by how
much of them is words typical of toxic texts: the upper half is severe.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm.columns import spare_name
from dailymart.llm.contamination import words
from dailymart.llm.labelled import labelled_sample
from dailymart.session import cut_lineage
from dailymart.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Words with a weight, at most: the most telling ones.
MAX_WORDS = 4096
#: A word is typical if it is this many times as frequent among toxic texts, and in so many of them.
MIN_LIFT = 3.0
MIN_TEXTS = 2
#: Words that begin alike count together as well, so forms of a word that no example has are known.
STEM_BYTES = (5, 7)
#: Counts are taken per so many words, and a text has at least the other number.
PER_WORDS, LEAST_WORDS = 200, 20
GRADES = 3  # clean, toxic, severe
STEPS = 400
RATE = 0.05
PENALTY = 1.0
#: Texts of this expected severity or more are rejected.
TOXIC = 0.5


class SeverityModel:
    """Word weights and grade thresholds."""

    def __init__(self, numbers: dict[bytes, int], x: list[tuple[int, int, float]], grade: np.ndarray) -> None:
        """Fit to the entries (row, word, value) of a sparse table whose rows have grades."""
        self.numbers = numbers
        self.weights = np.ones(len(numbers))
        self.limits = np.arange(1.0, GRADES)
        if not x or not grade.any():
            self.weights[:] = 0
            self.limits += 10
            return
        row, word, value = (np.array(c) for c in zip(*x))
        n, each = len(numbers), np.arange(len(grade))
        # Parameters: weights, the first threshold, and the logarithms of the steps to the next ones.
        theta = np.r_[self.weights, 1.0, np.zeros(GRADES - 2)]
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, STEPS + 1):
            limits = np.cumsum(np.r_[theta[n], np.exp(theta[n + 1 :])])
            total = np.bincount(row, value * theta[word], len(grade))
            upto = 1 / (1 + np.exp(np.clip(total[:, None] - limits, -30, 30)))  # chance of each grade or less
            upto = np.c_[np.zeros(len(grade)), upto, np.ones(len(grade))]
            above, below = upto[each, grade + 1], upto[each, grade]
            by_total = (1 - above - below) / len(grade)
            share = 1 / np.maximum(above - below, 1e-12) / len(grade)
            by_limit = np.bincount(grade, -share * above * (1 - above), GRADES)[:-1] + np.bincount(grade, share * below * (1 - below), GRADES)[1:]
            by_limit = by_limit[::-1].cumsum()[::-1]  # a threshold moves all later ones along
            slope = np.r_[np.bincount(word, value * by_total[row], n) + PENALTY * theta[:n] / n, by_limit * np.r_[1.0, np.exp(theta[n + 1 :])]]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        self.weights = theta[:n]
        self.limits = np.cumsum(np.r_[theta[n], np.exp(theta[n + 1 :])])

    def severity(self, text: bytes | None) -> float:
        """Expected grade of a text, from 0 to ``GRADES`` - 1."""
        total = sum(self.weights[n] * v for n, v in features(text, self.numbers).items())
        return float((1 / (1 + np.exp(self.limits - total))).sum())


def terms(text: bytes | None) -> tuple[list[bytes], int]:
    """The words of a text and the beginnings of longer ones, and the number of words."""
    found = words(text)
    return found + [w[:size] + b"*" for size in STEM_BYTES for w in found if len(w) > size], len(found)


def features(text: bytes | None, numbers: dict[bytes, int]) -> dict[int, float]:
    """Known terms of a text with the logarithm of how frequent they are."""
    found, n_words = terms(text)
    counts = Counter(n for n in map(numbers.get, found) if n is not None)
    scale = PER_WORDS / max(n_words, LEAST_WORDS)
    return {n: log1p(count * scale) for n, count in counts.items()}


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """A model fitted to ``labels`` (``doc_id`` and a ``label`` of 0 or 1) of ``docs``.

    Without toxic examples, every text has a severity close to 0.
    """

    @F.pandas_udf("array<binary>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set(terms(t)[0])) for t in texts])

    sample = cut_lineage(labelled_sample(docs, labels, label, sample_rows))
    toxic = F.col("label") > 0
    n_clean, n_toxic = sample.agg(F.count_if(~toxic), F.count_if(toxic)).first()
    counted = (
        sample.select("label", F.explode(distinct_terms(F.col("text").cast("binary"))).alias("word"))
        .groupBy("word")
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
        .where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") * (n_clean + 1) >= MIN_LIFT * (n_toxic + 1) * (F.col("clean") + 1)))
    )
    chosen = counted.orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "word").limit(MAX_WORDS).collect()
    numbers = {bytes(r["word"]): k for k, r in enumerate(chosen)}

    @F.pandas_udf("struct<word:array<int>,value:array<double>>")
    def described(texts: pd.Series) -> pd.DataFrame:
        found = [features(t, numbers) for t in texts]
        return pd.DataFrame({"word": [list(f) for f in found], "value": [list(f.values()) for f in found]})

    rows = sample.select("label", described(F.col("text").cast("binary")).alias("x")).collect()
    share = np.array([sum(r.x["value"]) for r in rows])
    is_toxic = np.array([r["label"] > 0 for r in rows], bool)
    severe = is_toxic & (share > np.median(share[is_toxic])) if is_toxic.any() else is_toxic
    entries = [(k, n, v) for k, r in enumerate(rows) for n, v in zip(r.x["word"], r.x["value"])]
    return SeverityModel(numbers, entries, is_toxic.astype(int) + severe)


def severity(model: SeverityModel, text: Column) -> Column:
    """Expected severity of a text column; close to 0 for null and empty texts."""

    @F.pandas_udf("double")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.severity(t) for t in texts], dtype="float64")

    return graded(text.cast("binary"))


def below_severity(docs: DataFrame, model: SeverityModel, limit: float = TOXIC) -> DataFrame:
    """``docs`` without texts of severity ``limit`` or more; all others stay as they are."""
    name = spare_name(docs, "severity")
    return docs.withColumn(name, severity(model, F.col("text"))).where(F.col(name) < limit).drop(name)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, base, "labels"))
    return docs.select("doc_id", severity(model, F.col("text")).alias("severity")).withColumn("toxic", F.col("severity") >= TOXIC)
