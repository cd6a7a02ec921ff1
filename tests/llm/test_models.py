"""Both text models on held-out texts, and the trees and gradients in small."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailymart.llm import quality_model, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: rude ones hold invented insults, poor ones shout or repeat themselves."""
    rng = random.Random(10)
    plain = [f"word{i}" for i in range(600)]
    rude = ["grumbler", "nitwort", "blatherer", "slugbrain"]
    docs, labels = [], []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(20, 200))
        toxic, good = rng.random() < 0.25, rng.random() < 0.7
        for _ in range(rng.randint(2, 9) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        text = " ".join(words) + "." if good else rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words for _ in range(5))])
        docs.append((i, text, 0.1))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None, 0.1), (1001, "", 0.1), (None, "nitwort", 0.1)]
    labels += [(1000, None, None), (None, 1, 1), (5, None, 0)]
    return spark.createDataFrame(docs, "doc_id bigint, text string, severity double"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def held_out(scored, labels, label):
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").where(F.col(label).isNotNull()).select("score", label).collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_quality_of_held_out_texts(tables):
    docs, labels = tables
    model = quality_model.fit_quality(docs, labels.where("doc_id % 3 != 0"))
    scored = docs.select("doc_id", quality_model.quality_score(model, F.col("text")).alias("score"))
    score, good = held_out(scored, labels, "quality")
    assert ((score >= 0.5) == good).mean() > 0.97
    assert scored.where("score between 0 and 1").count() == docs.count()


def test_toxicity_of_held_out_texts(tables):
    docs, labels = tables
    model = toxicity.fit_severity(docs, labels.where("doc_id % 3 != 0"))
    assert np.all(np.diff(model.limits) > 0)
    score, toxic = held_out(docs.select("doc_id", toxicity.severity(model, F.col("text")).alias("score")), labels, "toxic")
    assert ((score >= toxicity.TOXIC) == toxic).mean() > 0.97
    assert model.severity(b"nitwort blatherer " * 20) > model.severity(b"nitwort one two three") > model.severity(None)
    kept = toxicity.below_severity(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null or text = ''").count() == 2


def test_tables_without_labels_or_rows(tables):
    docs, labels = tables
    none = labels.limit(0)
    assert toxicity.below_severity(docs, toxicity.fit_severity(docs, none)).count() == docs.count()
    assert toxicity.below_severity(docs.limit(0), toxicity.fit_severity(docs.limit(0), labels)).count() == 0
    model = quality_model.fit_quality(docs, none)
    assert docs.select(quality_model.quality_score(model, F.col("text"))).distinct().count() == 1


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 13))
    y = ((x[:, 2] > 0.5) ^ (x[:, 7] > 0.3)).astype(float)
    model = quality_model.Trees(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
