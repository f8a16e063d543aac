"""Quality measures against a slow word-by-word count, and policies on the bits."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cargopulse.llm import quality_ledger as q


def _slow(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(covered)


def test_measures():
    random.seed(3)
    made_up = ["".join(random.choices("ab é\n\t\x1f#", weights=[4, 4, 5, 1, 2, 1, 1, 1], k=random.randint(0, 120))) for _ in range(400)]
    for text in ["", "a a a a", "a b c a b c a", *made_up]:
        assert q.measure(text)[:5] == _slow(text)


def test_odd_documents(odd_docs, no_docs):
    rows = q.quality_ledger(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["n_words"] == by_id[2]["n_words"] == by_id[3]["n_words"] == 0
    assert by_id[1]["fail_bits"] == by_id[2]["fail_bits"] == 1
    assert by_id[9]["fail_bits"] & q.Policy("giant", ("giant_word",)).mask()
    assert q.quality_ledger(no_docs).count() == 0


def test_policies_and_ablation(odd_docs):
    ledger = q.quality_ledger(odd_docs).checkpoint()
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in q.ablation(ledger, q.DEFAULT).collect()}
    for rule in q.RULES:
        without = q.Policy("without", tuple(name for name in q.DEFAULT.rules if name != rule.name))
        failed = ledger.where(rule.fails()).count()
        alone = ledger.where(without.keeps() & ~q.DEFAULT.keeps()).count()
        assert found[rule.name] == (failed, alone)
    assert ledger.where(F.col("fail_bits") == 0).count() == ledger.where(q.DEFAULT.keeps()).count()
