"""Mix overlapping sources to target weights with a min-cost flow.

Documents with the same set of sources are alike to the mixture, so only
their total size enters the flow: it routes words from each such pattern to
the quotas of its sources, and taking a pattern once more costs more each
time. The graph has one node a pattern and source, however many documents
there are. A seeded order then picks the documents that are taken once more
than the others of their pattern.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargopulse.llm.common import written

Pattern = tuple[str | None, ...]


def source_order(source: str | None) -> tuple[bool, str]:
    """By code point, null last."""
    return source is None, source or ""


def target_words(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float, max_repeats: int) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words, dealt by weight.

    No source gives more than ``max_repeats`` times its size; what is over
    goes to the others by weight, until none is over.
    """
    left, targets = share * sum(sizes.values()), {}
    open_ = [s for s in sorted(sizes, key=source_order)]
    while open_:
        weight = sum(weights[s] for s in open_)
        wanted = {s: left * weights[s] / weight if weight else 0.0 for s in open_}
        full = [s for s in open_ if wanted[s] > max_repeats * sizes[s]]
        if not full:
            return targets | wanted
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: Mapping[Pattern, int], quotas: Mapping[str | None, int], max_repeats: int) -> dict[tuple[Pattern, str | None], int]:
    """Words that each pattern gives to each of its sources.

    The flow fills the quotas as far as the patterns allow, and among all
    such flows has the least repetition: the r-th copy of a pattern costs r.
    """
    names = ["from", "to", *(("p", p) for p in patterns), *(("s", s) for s in quotas)]
    node = {name: i for i, name in enumerate(names)}
    ends, room, cost, edges = [], [], [], [[] for _ in names]

    def arc(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            edges[x].append(len(ends))
            ends.append(y)
            room.append(c)
            cost.append(p)

    for pattern, size in patterns.items():
        for copy in range(max_repeats):
            arc(0, node["p", pattern], size, copy)
    given = {}
    for pattern, size in patterns.items():
        for source in pattern:
            given[pattern, source] = len(ends)
            arc(node["p", pattern], node["s", source], max_repeats * size, 0)
    for source, quota in quotas.items():
        arc(node["s", source], 1, quota, 0)

    while True:
        price, via, waiting = {0: 0}, {}, deque([0])
        while waiting:
            at = waiting.popleft()
            for e in edges[at]:
                if room[e] and price[at] + cost[e] < price.get(ends[e], float("inf")):
                    price[ends[e]], via[ends[e]] = price[at] + cost[e], e
                    if ends[e] not in waiting:
                        waiting.append(ends[e])
        if 1 not in via:
            return {key: room[e ^ 1] for key, e in given.items() if room[e ^ 1]}
        path, at = [], 1
        while at:
            path.append(via[at])
            at = ends[via[at] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def cut_offs(docs: DataFrame, docs_per_bucket: int = 50_000) -> DataFrame:
    """``pattern_id`` and the last ``place`` in a seeded order that fills the pattern's ``quota``.

    ``docs`` has ``pattern_id``, ``quota``, ``place`` (a random long) and
    ``size``. Sizes are added up by range of places first and only inside a
    range one by one, so a pattern of any size spreads over many tasks. The
    last document is taken if that comes nearer to the quota. It is
    null for a pattern without any document to take.
    """
    largest = docs.groupBy("pattern_id").count().agg(F.max("count")).first()[0] or 1
    n_bits = max(4, (largest // docs_per_bucket).bit_length() + 1)
    placed = docs.withColumn("bucket", F.shiftright("place", 64 - n_bits))
    before = Window.partitionBy("pattern_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("pattern_id", "bucket").agg(F.sum("size").alias("words"))
    offsets = offsets.select("pattern_id", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("pattern_id", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    fits = (reached + F.col("size") / 2 <= F.col("quota")) & (F.col("quota") > 0)
    taken = placed.join(offsets, ["pattern_id", "bucket"]).select("pattern_id", F.when(fits, F.col("place")).alias("place"))
    return taken.groupBy("pattern_id").agg(F.max("place").alias("last"))


def _route(patterns: Mapping[Pattern, int], quotas: Mapping[str | None, int], max_repeats: int) -> dict[tuple[Pattern, str | None], int]:
    """``route``, with a shortcut for sources that share no document with another one."""
    shared = {source for pattern in patterns if len(pattern) > 1 for source in pattern}
    alone = {p: size for p, size in patterns.items() if p[0] not in shared}
    flow = {(p, p[0]): min(quotas[p[0]], max_repeats * size) for p, size in alone.items()}
    return flow | route({p: n for p, n in patterns.items() if p not in alone}, {s: quotas[s] for s in quotas if s in shared}, max_repeats)


def _names(sources: Column) -> Column:
    """A document's distinct sources in order; none count as one null source."""
    return F.when(F.coalesce(F.size(sources), F.lit(0)) > 0, F.array_sort(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))


def _size(size: Column) -> Column:
    return F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")


def plan_mixture(
    docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_repeats: int = 2, max_patterns: int = 10_000
) -> DataFrame:
    """What ``take`` needs to know: one row for each set of sources.

    ``docs`` has ``sources``, ``size`` and ``place`` as for ``take``; it is read several times.
    """
    docs = docs.select(_names(F.col("sources")).alias("sources"), _size(F.col("size")).alias("size"), "place")
    rows = docs.groupBy("sources").agg(F.sum("size").alias("size")).limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        raise ValueError(f"more than max_patterns={max_patterns} different sets of sources")
    patterns = {tuple(r["sources"]): r["size"] for r in sorted(rows, key=lambda r: [source_order(s) for s in r["sources"]])}
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    order = sorted(sizes, key=source_order)
    targets = target_words(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share, max_repeats)
    flow = _route(patterns, {s: round(targets[s]) for s in order}, max_repeats)

    plan = []
    for i, (pattern, size) in enumerate(patterns.items()):
        words = sum(flow.get((pattern, source), 0) for source in pattern)
        whole = min(words // size, max_repeats) if size else 0
        own = [{s or "": float(values[s]) for s in pattern} for values in (sizes, targets)]
        plan.append((i, list(pattern), whole, words - whole * size if whole < max_repeats else 0, size, *own))
    plan = docs.sparkSession.createDataFrame(
        plan,
        "pattern_id int, sources array<string>, whole long, rest long, pattern_size long, source_sizes map<string,double>, targets map<string,double>",
    )
    # Arrays with a null element are equal to each other in joins. The plan has a row a pattern: at most max_patterns.
    planned = docs.join(F.broadcast(plan.select("pattern_id", "sources", "rest", "pattern_size")), "sources")

    # Documents that make up over a hundredth of what is still wanted are decided first; small ones then fill the gap.
    large = _is_large(F.col("size"), F.col("rest"))
    large_sizes = planned.where(large).groupBy("pattern_id").agg(F.sum("size").alias("large_size"))
    first = planned.where(large).join(F.broadcast(large_sizes), "pattern_id")
    quota = F.col("rest") * F.col("large_size") / F.greatest("pattern_size", F.lit(1))
    last_large = written(cut_offs(first.withColumn("quota", quota)).withColumnRenamed("last", "last_large"), "mixture-large")
    filled = planned.where(large).join(F.broadcast(last_large), "pattern_id").where("place <= last_large").groupBy("pattern_id").agg(F.sum("size").alias("filled"))
    second = planned.where(~large).join(F.broadcast(filled), "pattern_id", "left")
    last_small = cut_offs(second.withColumn("quota", F.col("rest") - F.coalesce("filled", F.lit(0)))).withColumnRenamed("last", "last_small")
    return written(plan.join(last_large, "pattern_id", "left").join(last_small, "pattern_id", "left").drop("pattern_id", "pattern_size"), "mixture-plan")


def _is_large(size: Column, rest: Column) -> Column:
    return size * 100 > rest


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with ``copies``, ``source_sizes`` and ``targets`` by the plan; rows stay where they are.

    ``docs`` has ``sources``, ``size`` and ``place``, a random long of the
    document's own that decides which documents are taken once more.
    """
    rule = F.broadcast(plan.withColumnRenamed("sources", "names"))  # a row for each set of sources
    last = F.when(_is_large(_size(docs["size"]), F.col("rest")), F.col("last_large")).otherwise(F.col("last_small"))
    once_more = F.coalesce(docs["place"] <= last, F.lit(False)).cast("long")
    taken = docs.join(rule, _names(docs["sources"]) == F.col("names"))
    return taken.select(*docs.columns, (F.col("whole") + once_more).alias("copies"), "source_sizes", "targets")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    max_patterns: int = 10_000,
) -> DataFrame:
    """How often each document goes into the mixture.

    ``docs`` has ``doc_id``, ``sources`` (array of names; a null array or an
    empty one counts as one null source) and ``size`` in words (null: 0).
    ``weights`` are dealt to the sources in code-point order, null last,
    repeating. Returns ``doc_id``, ``sources``, ``size``, ``copies`` and
    ``taken`` (words, copies counted) for every row, and ``source_sizes`` and
    ``targets``, both maps by source name (a null name reads as ``""``)
    limited to the document's own sources. The same rows and seed give the
    same mixture; rows with equal ids are taken alike.

    Sources and patterns are what an operator of the mixture lists by hand,
    so more than ``max_patterns`` patterns raise ``ValueError``.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    sized = docs.select("doc_id", _names(F.col("sources")).alias("sources"), _size(F.col("size")).alias("size"), place.alias("place"))
    sized = written(sized, "mixture-sizes")
    mixed = take(sized, plan_mixture(sized, weights, share, max_repeats, max_patterns))
    return mixed.select("doc_id", "sources", "size", "copies", (F.col("copies") * F.col("size")).alias("taken"), "source_sizes", "targets")
