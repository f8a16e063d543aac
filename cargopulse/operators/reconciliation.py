"""Compare what several feeds say about the same shipments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_statuses(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per shipment id, one lower-cased status column per feed, and ``conflict``.

    ``feeds`` maps column names to tables of ``shipment_id`` and ``status``,
    one row an id. They are stacked and grouped once instead of joined one
    after the other, which would shuffle the growing result each time. Null
    and ``unknown`` statuses conflict with nothing.
    """
    stacked = [df.select("shipment_id", F.lit(name).alias("feed"), F.lower("status").alias("status")) for name, df in feeds.items()]
    by_id = reduce(DataFrame.unionByName, stacked).where(F.col("shipment_id").isNotNull()).groupBy("shipment_id")
    wide = by_id.agg(*(F.max(F.when(F.col("feed") == name, F.col("status"))).alias(name) for name in feeds))
    known = F.filter(F.array(*feeds), lambda s: s != "unknown")
    return wide.withColumn("conflict", F.size(F.array_distinct(known)) > 1)
