"""Mixtures: targets, cheapest flows and whole documents near the quotas."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cargopulse.llm import mixture


def test_targets_stay_below_the_repeats():
    sizes = {"a": 100, "b": 1000, None: 50, "c": 0}
    targets = mixture.target_words(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5, 2)
    assert targets == {"a": 200.0, None: 100.0, "c": 0.0, "b": 1.5 * 1150 - 300}


def test_flow_fills_the_quotas_at_the_least_cost():
    random.seed(1)
    for _ in range(60):
        patterns = {("a",): random.randint(0, 3), ("b",): random.randint(0, 3), ("a", "b"): random.randint(0, 3)}
        quotas = {"a": random.randint(0, 7), "b": random.randint(0, 7)}
        flow = mixture.route(patterns, quotas, 2)
        used = {p: sum(flow.get((p, s), 0) for s in p) for p in patterns}
        cost = sum(max(0, used[p] - patterns[p]) for p in patterns)
        assert all(used[p] <= 2 * patterns[p] for p in patterns)
        assert all(sum(flow.get((p, s), 0) for p in patterns) <= quotas[s] for s in quotas)
        best = (0, 0)
        ranges = [range(2 * patterns[p] + 1) for p in patterns]
        for a, b, both in itertools.product(*ranges):
            for to_a in range(both + 1):
                if a + to_a <= quotas["a"] and b + both - to_a <= quotas["b"]:
                    extra = sum(max(0, n - patterns[p]) for p, n in zip(patterns, (a, b, both), strict=True))
                    best = max(best, (a + b + both, -extra))
        assert (sum(used.values()), -cost) == best


def _documents(spark, n=6000):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), (F.col("id") % 7).cast("string")))
    size = F.pmod(F.xxhash64("id"), F.lit(400)) + F.when(F.col("id") % 997 == 0, 9000).otherwise(0)
    return spark.range(n).select(F.col("id").alias("doc_id"), F.array(source).alias("sources"), size.alias("size"))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = _documents(spark)
    rows = mixture.mix_sources(docs, (3, 1, 2), seed=4).collect()
    assert len(rows) == docs.count()
    taken = {}
    for r in rows:
        name = r["sources"][0] or ""
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
        taken.setdefault(name, [0, r["targets"][name]])[0] += r["taken"]
    assert len(taken) == 9
    for words, target in taken.values():
        assert words == pytest.approx(target, rel=0.01)
    again = mixture.mix_sources(docs.repartition(5), (3, 1, 2), seed=4)
    pick = ["doc_id", "copies"]
    assert sorted(again.select(pick).collect()) == sorted((r["doc_id"], r["copies"]) for r in rows)


def test_overlapping_sources_and_odd_rows(spark):
    rows = [(1, ["a", "b"], 10), (2, ["b", "a", "a"], 10), (3, None, 5), (4, [], None), (5, [None], 7), (6, ["b"], 0), (6, ["b"], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size int")
    found = mixture.mix_sources(docs, (1,), share=1.0).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5, 6, 6]
    assert {r["doc_id"]: r["taken"] for r in found}[4] == 0
    assert mixture.mix_sources(docs.where("false"), (1,)).count() == 0


def test_too_many_patterns_are_refused(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.array(F.col("id").cast("string")).alias("sources"), F.lit(1).alias("size"))
    with pytest.raises(ValueError, match="max_patterns"):
        mixture.mix_sources(docs, (1,), max_patterns=10)


def test_many_sources_without_overlap(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.array((F.col("id") % 4000).cast("string")).alias("sources"), F.lit(10).alias("size"))
    rows = mixture.mix_sources(docs, (1,), share=2.0).collect()
    assert len(rows) == 12_000 and all(r["copies"] == 2 for r in rows)
