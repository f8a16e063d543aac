"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

import pytest

from cargopulse.llm import spelling_variants as sv


def _one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def _expected(counts):
    near = {w: [v for v in counts if _one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("most", [sv.MOST_WORDS, 40])
def test_equals_brute_force(spark, monkeypatch, most):
    """Also where crowded places are split."""
    monkeypatch.setattr(sv, "MOST_WORDS", most)
    monkeypatch.setattr(sv, "MEET_WORDS", 100)
    random.seed(8)
    words = {"".join(random.choices("abcdeéÉzÿ", k=random.randint(1, 5))) for _ in range(700)}
    counts = {word: 2 ** random.randint(0, 12) for word in sorted(words)} | {"x" * 3000: 1, "x" * 2999: 9, "x" * 1500 + "y" + "x" * 1499: 2}
    found = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == _expected(counts)


def test_letter_runs_of_odd_texts(spark, odd_docs):
    words = sv.letter_runs(odd_docs.where("doc_id in (1, 2, 3, 4, 6, 8)"))
    assert sorted(r["word"] for r in words.where("doc_id != 8").collect()) == sorted(["one", "one", "a", "b", "c", "d", "e"])
    # Only A-Z are put into lower case.
    made_up = spark.createDataFrame([(1, "ÀB×Çd Éa-B")], "doc_id long, text string")
    assert [r["word"] for r in sv.letter_runs(made_up).collect()] == ["Àb×Çd", "Éa", "b"]
    assert {r["word"]: r["n"] for r in sv.frequent_words(words, min_length=3, min_count=2).collect()} == {"one": 2}


def test_no_words(no_docs):
    assert sv.spelling_variants(sv.frequent_words(sv.letter_runs(no_docs))).count() == 0
