"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (the smallest node reached) for every node of an edge.

    ``edges`` has two columns of the same type; loops and repeated edges do
    no harm. Each round first ties the larger neighbours of every node to its
    smallest one and then the smaller neighbours, until all edges point at
    the smallest node of their component. Minima are worked out by partial
    aggregation, so a node with very many neighbours is no task's burden.
    """
    a, b = edges.columns
    down = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
        down = small.unionByName(least.withColumnRenamed("m", "v")).where("u != v").distinct().checkpoint()
        now = down.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components were still changing after {max_rounds} rounds")
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
