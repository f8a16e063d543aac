"""Date lasting changes of the rejection rate to the landed file where they begin.

The files, in landing order, are cut into runs with one rejection rate each.
More runs always fit the counts better, so every run has a price; the cheapest
cut keeps the changes that are too large for chance and no others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Price of a run, as a multiple of the logarithm of the number of files.
RUN_PRICE = 3.0
#: Costs that differ by less are equal.
TIE = 1e-9


def _misfit(rejected: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of the counts under their own rate."""
    kept = total - rejected
    parts = [np.where(n > 0, n * np.log(np.maximum(n, 1) / total), 0.0) for n in (rejected, kept)]
    return -2 * (parts[0] + parts[1])


def cheapest_runs(rejected: np.ndarray, total: np.ndarray) -> list[int]:
    """Where each run of the cheapest cut starts; of equally cheap ones that with fewest runs.

    Works through the files once, with the best cut up to each of them. A
    start that is beaten without paying for another run can never win again
    and is dropped, so that a long feed stays cheap if its rate changes.
    """
    price = RUN_PRICE * np.log(max(len(total), 1))
    r, t = (np.concatenate([[0], np.cumsum(x)]) for x in (rejected, total))
    cost, runs, start = np.zeros(len(t)), np.zeros(len(t), int), np.zeros(len(t), int)
    open_ = np.array([0])
    for end in range(1, len(t)):
        without_price = cost[open_] + _misfit(r[end] - r[open_], t[end] - t[open_])
        best = without_price.min()
        equal = open_[without_price <= best + TIE]
        start[end] = equal[np.argmin(runs[equal])]
        cost[end], runs[end] = best + price, runs[start[end]] + 1
        open_ = np.append(open_[without_price <= cost[end] + TIE], end)
    found, end = [], len(total)
    while end > 0:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def rejection_rate_shifts(assessed: DataFrame) -> DataFrame:
    """The runs of landed files with one rejection rate, in order.

    ``assessed`` are judged rows with ``src_file`` and ``landed_at``; repeated
    rows count. ``change`` tells whether a run's rate is a ``rise`` or a
    ``fall`` against the one before. The rows are first counted by file; one
    task then goes through these counts, a row for each file.
    """
    rejected = F.count_if(F.col("rejection_reasons") != "").alias("rejected")
    files = assessed.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("total"), rejected)

    def number(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values(["landed_at", "src_file"], ignore_index=True)
        starts = cheapest_runs(counts["rejected"].to_numpy(), counts["total"].to_numpy())
        return counts.assign(run_no=np.searchsorted(starts, np.arange(len(counts)), side="right"))

    numbered = files.groupBy().applyInPandas(number, "src_file string, landed_at timestamp, total long, rejected long, run_no long")
    first = F.min(F.struct("landed_at", "src_file")).alias("first")
    runs = numbered.groupBy("run_no").agg(first, F.count("*").alias("files"), F.sum("total").alias("total_rows"), F.sum("rejected").alias("rejected_rows"))
    runs = runs.withColumn("rejected_pct", F.col("rejected_rows") / F.col("total_rows") * 100)
    before = F.lag("rejected_pct").over(Window.orderBy("run_no"))  # a row a run
    change = F.when(F.col("rejected_pct") > before, "rise").when(F.col("rejected_pct") < before, "fall")
    return runs.select(
        "run_no", F.col("first.src_file").alias("first_file"), F.col("first.landed_at").alias("started_at"), "files", "total_rows", "rejected_rows", "rejected_pct", change.alias("change")
    )
