"""Toxicity on made-up texts, with held-out accuracy, odd texts and exact features."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cargopulse.llm import toxicity

PLAIN = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]


def _texts(seed, n=1500):
    """Made-up texts; every fourth one holds made-up insults, partly inflected."""
    random.seed(seed)
    rows = []
    for i in range(n):
        words = random.choices(PLAIN, k=random.randint(5, 120))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(random.randrange(len(words)), random.choice(["Grubno!", "snorfel" + random.choice(["en", "is", "ou"])]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_texts_and_storage_order(spark):
    known = spark.createDataFrame(_texts(1), "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    unseen = _texts(2)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(unseen, "doc_id long, text string, toxic int"), model).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in unseen]
    assert np.mean(right) > 0.98
    assert 0 < len(model.features) < 5000
    again = toxicity.fit_toxicity(known.repartition(7).drop("toxic"), known.select("doc_id", "toxic").repartition(3))
    assert (again.features == model.features).all() and (again.weights == model.weights).all() and again.bias == model.bias


def test_odd_texts_and_no_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (4, 1), (7, 0), (None, 1), (8, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(odd_docs, labels)
    rows = toxicity.score_toxicity(odd_docs, model).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in odd_docs.collect())
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    nothing = toxicity.fit_toxicity(odd_docs, labels.where("false"))
    assert all(r["score"] < 1e-9 for r in toxicity.score_toxicity(odd_docs, nothing).collect())


def _distinct(text):
    parts = [features for _, features in toxicity._by_text(toxicity.TextFeatures(), [text])]
    return set(np.concatenate(parts).tolist()) if parts else set()


@pytest.mark.parametrize("joint", [" ", "\n", ", "])
def test_features_are_words_stems_and_pairs(joint):
    words = ["snorfelen", "É1", "ab", "snorfelis"]
    assert len(_distinct(words[0])) == 2
    assert len(_distinct(words[0]) & _distinct(words[3])) == 1  # the stem
    pairs = [(0, 1), (1, 2), (2, 3), (0, 2), (1, 3), (0, 3)]
    assert len(_distinct(joint.join(words))) == 4 + 3 + len(pairs)
    assert _distinct(joint.join(words)) == _distinct(joint.join(words).upper() + "!")


def test_very_long_texts_lose_nothing(monkeypatch):
    random.seed(3)
    text = " ".join(random.choices(PLAIN, k=3000))
    whole = _distinct(text)
    monkeypatch.setattr(toxicity, "PIECE", 400)
    assert _distinct(text) == whole
    assert _distinct("x" * 5000)
