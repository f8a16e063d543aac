"""One status per query from vendors of unequal, unknown reliability.

Every query has one true status. A vendor reports it with a probability of
its own, its reliability, and otherwise any of the other statuses. Neither is
known, so both are estimated in turn (expectation maximisation): the vendors'
reliabilities give each query's status probabilities, and these tell how often
each vendor was right. Queries with the same answers are alike, so the
estimation works on the few different sets of answers, each with its count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargopulse.operators.vendors import VENDORS

#: In code-point order, which decides ties.
STATUSES = ("delayed", "delivered", "in_transit")
START_RELIABILITY, ROUNDS, TIE = 0.8, 20, 1e-9


@dataclass(frozen=True)
class Estimate:
    """Reliability of each vendor, and each query's most probable status."""

    reliability: dict[str, float]
    statuses: DataFrame


def answers_by_query(normalised: DataFrame) -> DataFrame:
    """``query_id``, its smallest ``request_id``, and how often each vendor gave each status.

    ``votes`` lists the counts vendor by vendor; copies of a reply must have
    been removed. Queries without an answer are left out.
    """
    status = F.lower("normalised_status")
    votes = [F.count_if(F.col("usable") & (F.col("vendor") == v) & (status == s)) for v in VENDORS for s in STATUSES]
    queries = normalised.groupBy("query_id").agg(F.min("request_id").alias("request_id"), F.array(*votes).alias("votes"))
    return queries.where(F.exists("votes", lambda n: n > 0))


def status_probabilities(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Probability of each status (last axis) for each set of votes (set, vendor, status)."""
    answers = votes.sum(axis=2, keepdims=True)
    right, wrong = np.log(reliability)[:, None], np.log((1 - reliability) / (len(STATUSES) - 1))[:, None]
    likelihood = (votes * right + (answers - votes) * wrong).sum(axis=1)
    odds = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def vendor_consensus(normalised: DataFrame) -> Estimate:
    """Estimate reliabilities and settle on one status per answered query.

    ``normalised`` are vendor replies from ``normalise_replies``. The result
    has ``query_id, request_id, status, probability, answers``. The different
    sets of votes are brought to the driver: 63 with one answer a vendor, and
    never more than repeated answers to single queries allow.
    """
    queries = answers_by_query(normalised)
    sets = queries.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([r["votes"] for r in sets], float).reshape(len(sets), len(VENDORS), len(STATUSES))
    weights = np.array([r["count"] for r in sets], float)
    n_answers = np.einsum("i,ivs->v", weights, votes)
    reliability = np.full(len(VENDORS), START_RELIABILITY)
    for _ in range(ROUNDS):
        right = np.einsum("i,ivs,is->v", weights, votes, status_probabilities(votes, reliability)) if sets else 0.0
        reliability = (1 + right) / (2 + n_answers)
    settled = []
    for row, chances in zip(sets, status_probabilities(votes, reliability) if sets else (), strict=True):
        best = int(np.argmax(chances >= chances.max() - TIE))
        settled.append((row["votes"], STATUSES[best], float(chances[best]), int(sum(row["votes"]))))
    settled = normalised.sparkSession.createDataFrame(settled, "votes array<long>, status string, probability double, answers long")
    statuses = queries.join(F.broadcast(settled), "votes").select("query_id", "request_id", "status", "probability", "answers")
    return Estimate(dict(zip(VENDORS, reliability.tolist(), strict=True)), statuses)
