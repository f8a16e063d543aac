"""Changes of the rejection rate against every possible cut, and in a made-up feed."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from cargopulse.operators import rate_shifts


def _cost(runs, n_files):
    log = lambda n, total: n * math.log(n / total) if n else 0.0
    return sum(3 * math.log(n_files) - 2 * (log(r, t) + log(t - r, t)) for r, t in runs)


def test_equals_trying_every_cut():
    random.seed(6)
    for _ in range(60):
        total = [random.randint(1, 60) for _ in range(9)]
        rates = random.choices([0.05, 0.5, 0.9], k=3)
        rejected = [sum(random.random() < rates[i // 3] for _ in range(t)) for i, t in enumerate(total)]
        cuts = [(0, *cut) for k in range(9) for cut in itertools.combinations(range(1, 9), k)]

        def price(cut, total=total, rejected=rejected):
            return _cost([(sum(rejected[a:b]), sum(total[a:b])) for a, b in itertools.pairwise([*cut, 9])], 9)

        best = min(map(price, cuts))
        found = rate_shifts.cheapest_runs(np.array(rejected), np.array(total))
        assert price(found) == pytest.approx(best)
        assert len(found) == min(len(cut) for cut in cuts if price(cut) < best + 1e-9)


def _feed(spark, rate):
    """A made-up feed: a file an hour with 40 rows, all landed twice."""
    start = dt.datetime(2025, 1, 1)
    rows = [(f"f{f:03}", start + dt.timedelta(hours=f), "BAD" if line * 7 % 40 < 40 * rate(f) else "") for f in range(200) for line in range(40)]
    return spark.createDataFrame(rows * 2, "src_file string, landed_at timestamp, rejection_reasons string").repartition(5)


def test_planted_rise_is_dated_to_its_file(spark):
    rows = rate_shifts.rejection_rate_shifts(_feed(spark, lambda f: 0.3 if 120 <= f < 150 else 0.1)).orderBy("run_no").collect()
    assert [(r["first_file"], r["files"], r["change"]) for r in rows] == [("f000", 120, None), ("f120", 30, "rise"), ("f150", 50, "fall")]
    assert [(r["started_at"], r["total_rows"], r["rejected_rows"], r["rejected_pct"]) for r in rows][1] == (dt.datetime(2025, 1, 6), 2400, 720, 30.0)


def test_steady_and_empty_feeds(spark):
    assert rate_shifts.rejection_rate_shifts(_feed(spark, lambda f: 0.1)).count() == 1
    assert rate_shifts.rejection_rate_shifts(_feed(spark, lambda f: 0.0).where("false")).count() == 0
