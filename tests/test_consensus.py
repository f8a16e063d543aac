"""Vendor reliability and monthly summaries on made-up replies."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import pytest

from cargopulse.operators import consensus
from cargopulse.operators import vendors as V

SCHEMA = "query_id long, request_id string, vendor string, normalised_status string, usable boolean"


def _replies(n=4000):
    """Made-up vendors that are right in 95, 60 and 55 of 100 answers."""
    random.seed(2)
    truth, rows = {}, []
    for query in range(n):
        truth[query] = random.choice(consensus.STATUSES)
        for vendor, chance in zip(V.VENDORS, (0.95, 0.6, 0.55), strict=True):
            wrong = random.choice([s for s in consensus.STATUSES if s != truth[query]])
            status = truth[query] if random.random() < chance else wrong
            rows.append((query, f"s{query}", vendor, status.upper(), random.random() < 0.9))
    return truth, rows


def test_reliable_vendors_outweigh_the_majority(spark):
    truth, rows = _replies()
    estimate = consensus.vendor_consensus(spark.createDataFrame(rows, SCHEMA))
    assert list(estimate.reliability.values()) == pytest.approx([0.95, 0.6, 0.55], abs=0.04)
    found = {r["query_id"]: r for r in estimate.statuses.collect()}
    answers = collections.defaultdict(list)
    for query, _, _, status, usable in rows:
        if usable:
            answers[query].append(status.lower())
    assert {q: r["answers"] for q, r in found.items()} == {q: len(a) for q, a in answers.items()}
    majority = {q: collections.Counter(sorted(a)).most_common(1)[0][0] for q, a in answers.items()}
    right = lambda statuses: sum(statuses[q] == truth[q] for q in answers)
    assert right({q: r["status"] for q, r in found.items()}) > right(majority) + 100


def test_equals_the_model_answer_by_answer(spark):
    _, rows = _replies(60)
    rows += [(0, "a", "vendor_a", "DELAYED", True), (99, "x", "vendor_b", "unknown", True), (98, "y", "vendor_c", "delayed", False)]
    p, answers = dict.fromkeys(V.VENDORS, 0.8), [(q, v, s.lower()) for q, _, v, s, ok in rows if ok and s != "unknown"]

    def probabilities():
        found = {}
        for query in {q for q, _, _ in answers}:
            own = [(v, s) for q, v, s in answers if q == query]
            odds = [math.prod(p[v] if s == status else (1 - p[v]) / 2 for v, s in own) for status in consensus.STATUSES]
            found[query] = {status: o / sum(odds) for status, o in zip(consensus.STATUSES, odds, strict=True)}
        return found

    for _ in range(20):
        chances = probabilities()
        p = {vendor: (1 + sum(chances[q][s] for q, v, s in answers if v == vendor)) / (2 + sum(v == vendor for _, v, _ in answers)) for vendor in p}
    estimate = consensus.vendor_consensus(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert estimate.reliability == pytest.approx(p)
    chances = probabilities()
    found = {r["query_id"]: r for r in estimate.statuses.collect()}
    assert set(found) == set(chances) and found[0]["request_id"] == "a"
    for query, r in found.items():
        assert r["probability"] == pytest.approx(chances[query][r["status"]]) == pytest.approx(max(chances[query].values()))


def test_no_answers(spark):
    estimate = consensus.vendor_consensus(spark.createDataFrame([], SCHEMA))
    assert estimate.statuses.count() == 0 and estimate.reliability == dict.fromkeys(V.VENDORS, 0.5)


def test_monthly_summaries_estimate_large_overlaps(spark):
    months = [dt.datetime(2025, m, 28, 23) for m in (1, 2, 12)]
    ranges = [(0, 400_000), (300_000, 700_000), (900_000, 900_010)]
    rows = [spark.range(*r).selectExpr("cast(id as string) request_id", f"timestamp'{m}' received_at") for r, m in zip(ranges, months, strict=True)]
    replies = rows[0].union(rows[1]).union(rows[2]).union(rows[2]).union(spark.createDataFrame([("", months[2])], "request_id string, received_at timestamp"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in V.repeat_enquiries(V.enquiries_by_month(replies, "UTC")).collect()}
    exact = {("2025-01", "2025-02"): (100_000, 700_000), ("2025-01", "2025-12"): (0, 400_011), ("2025-02", "2025-12"): (0, 400_011)}
    assert set(found) == set(exact)
    for pair, (both, either) in exact.items():
        assert found[pair] == pytest.approx((both, either), abs=0.02 * either)
