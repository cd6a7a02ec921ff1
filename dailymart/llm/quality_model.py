"""Quality classifier: histogram gradient-boosted trees over statistics of a text.

Statistics are binned once, so a split is found by adding gradients up per bin. Trees
are complete and stored as flat arrays, which lets numpy walk all documents of
a batch down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm.labelled import labelled_sample
from dailymart.sources.tables import read_table

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.15
SMOOTHING = 1.0
#: A score from here on predicts good quality.
GOOD = 0.3

STATISTICS = (
    "words",
    "characters per word",
    "words per line",
    "share of distinct words",
    "share of words equal to the one before",
    "share of distinct lines",
    "share of capitals",
    "share of digits",
    "share of sentence marks",
    "share of exclamation marks",
    "share of bars",
    "share of other symbols",
    "share of characters beyond ASCII",
)


def statistics(text: bytes | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a UTF-8 text; all zero without words."""
    words = (text or b"").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, size = len(words), sum(map(len, words))
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    count = lambda marks: float(of[list(marks)].sum())
    return (
        float(n),
        size / n,
        n / len(lines),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        float(of[65:91].sum()) / size,
        float(of[48:58].sum()) / size,
        count(b".,;:?") / n,
        count(b"!") / n,
        count(b"|") / n,
        count(b"#*$%&<>@=_~^\\/{}[]") / n,
        float(of[128:].sum()) / size,
    )


class Trees:
    """Boosted complete trees: node k of a tree splits into 2k + 1 and 2k + 2."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit to rows ``x`` with labels ``y`` of 0 and 1."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(share / (1 - share)))
        inner = 2**DEPTH - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.limit = np.full((TREES, inner), np.inf)
        self.leaf = np.zeros((TREES, inner + 1))
        if len(set(y.tolist())) < 2:
            return
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
        margin = np.full(len(y), self.start)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for depth in range(DEPTH):
                first, width = 2**depth - 1, 2**depth
                best = np.full(width, 1e-6)
                for f, e in enumerate(edges):
                    place = (node - first) * BINS + bins[:, f]
                    g = np.bincount(place, slope, width * BINS).reshape(width, BINS).cumsum(1)
                    h = np.bincount(place, curve, width * BINS).reshape(width, BINS).cumsum(1)
                    worth = lambda g, h: g * g / (h + SMOOTHING)
                    gain = worth(g, h) + worth(g[:, -1:] - g, h[:, -1:] - h) - worth(g[:, -1:], h[:, -1:])
                    at = gain[:, : len(e)].argmax(1) if len(e) else np.zeros(width, np.int64)
                    top = gain[np.arange(width), at]
                    better = np.flatnonzero((top > best) & (len(e) > 0))
                    best[better] = top[better]
                    self.feature[tree, first + better] = f
                    self.limit[tree, first + better] = e[at[better]] if len(e) else np.inf
                node = 2 * node + 1 + (x[np.arange(len(x)), self.feature[tree, node]] > self.limit[tree, node])
            leaf = node - inner
            g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
            self.leaf[tree] = RATE * g / (h + SMOOTHING)
            margin += self.leaf[tree, leaf]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin, row = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            margin += leaf[node - len(limit)]
        return 1 / (1 + np.exp(-margin))


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted to ``labels`` (``doc_id`` and a ``label`` of 0 or 1) of ``docs``.

    Without labels, or with labels of one kind, every text gets the same score.
    """

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_table(texts)))

    sample = labelled_sample(docs, labels, label, sample_rows)
    rows = sample.select(described(F.col("text").cast("binary")), F.col("label").cast("double")).collect()
    return Trees(np.array([r[0] for r in rows]).reshape(-1, len(STATISTICS)), np.array([r[1] for r in rows]))


def quality_score(model: Trees, text: Column) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts have one as well."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(_table(texts)))

    return scored(text.cast("binary"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the labels of the held-out fifth."""
    docs, labels = read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
