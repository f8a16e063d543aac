"""Judge urls against allow and block lists with cascades of Bloom filters.

A Bloom filter over the listed keys also passes some keys that are not
listed. Over a known universe of keys those can be found and put into a
second filter, the listed keys that this one passes into a third, and so on
until a level passes nothing wrongly. The first level that lacks a key then
tells exactly whether the key is listed. The levels are a few bits a key and
travel with the query, so the pages are judged where they are read: without
a join, a shuffle or Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row table with its words of 64 bits."""

    words: DataFrame
    n_bits: int
    seed: int
    n_hashes: int

    def passes(self, key: Column) -> Column:
        words = self.words.scalar()
        tests = []
        for bit in _bits(key, self.n_bits, self.seed, self.n_hashes):
            word = F.element_at(words, (F.shiftright(bit, 6) + 1).cast("int"))
            tests.append(F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return reduce(lambda a, b: a & b, tests)


def _bits(key: Column, n_bits: int, seed: int, n_hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(n_bits)) for i in range(n_hashes)]


def _level(keys: DataFrame, n_keys: int, seed: int, bits_per_key: int, n_hashes: int, max_bytes: int) -> Level:
    n_bits = max(64, 1 << (n_keys * bits_per_key - 1).bit_length())
    if n_bits > 8 * max_bytes:
        raise ValueError(f"{n_keys} keys need {n_bits // 8} bytes of filter, more than max_bytes={max_bytes}")
    bit = F.explode(F.array(*_bits(F.col("key"), n_bits, seed, n_hashes)))
    filled = (
        keys.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(bit, 64) as int))")).alias("bits"))
    )
    every = keys.sparkSession.range(n_bits // 64).withColumnRenamed("id", "word")
    packed = every.join(filled, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("w"))
    words = packed.agg(F.transform(F.array_sort(F.collect_list("w")), lambda w: w["bits"]).alias("words"))
    return Level(words.checkpoint(), n_bits, seed, n_hashes)


@dataclass(frozen=True)
class Cascade:
    """Exact membership in a list for every key of the universe it was built on."""

    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        inside = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            inside = F.when(self.levels[depth].passes(key), inside).otherwise(F.lit(depth % 2 == 1))
        return inside


def build_cascade(
    listed: DataFrame, universe: DataFrame, bits_per_key: int = 12, n_hashes: int = 4, max_bytes: int = 32 << 20
) -> Cascade:
    """Cascade for the listed keys over a universe; both have a column ``key``.

    ``max_bytes`` bounds each filter, which every task receives; a list too
    long for it raises ``ValueError``. Null keys are in no list. Each level
    holds only what the level before passed wrongly, so their sizes shrink
    fast.
    """
    listed = listed.select("key").dropna().distinct()
    inside = universe.join(listed, "key", "left_semi").checkpoint()
    outside = universe.join(listed, "key", "left_anti")
    levels: list[Level] = []
    n_keys = inside.count()
    while n_keys:
        levels.append(_level(inside, n_keys, len(levels), bits_per_key, n_hashes, max_bytes))
        wrongly = outside.where(levels[-1].passes(F.col("key"))).checkpoint()
        inside, outside = wrongly, inside
        n_keys = inside.count()
    return Cascade(tuple(levels))


def _shaped(host: Column, path: Column, labels: int, length: int) -> Column:
    """The key a rule of this shape would have if it fitted the url, else null."""
    fits = (F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= length)
    return F.when(fits, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", **filter_options: int) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``rule`` (a host followed by a path that starts with ``/``)
    and ``action`` (``allow`` or ``block``). A rule fits its host and all
    subdomains if the url's path starts with the rule's; the longest rule
    that fits wins, of equally long ones that with the longer host, and a
    rule given with both actions blocks. Urls that no rule fits get
    ``default`` and a null ``rule``.

    Rules are looked up by shape, the number of host labels and the length
    of the path, so a url has one candidate key for each shape in the list.
    """
    rules = rules.select("rule", "action", F.instr("rule", "/").alias("slash")).where("slash > 0")
    shapes = (
        rules.select(
            F.size(F.split(F.expr("left(rule, slash - 1)"), r"\.")).alias("labels"),
            (F.length("rule") - F.col("slash") + 1).alias("length"),
        )
        .distinct()
        .collect()
    )
    parts = pages.select("page_id", host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = [_shaped(F.col("host"), F.col("path"), s["labels"], s["length"]) for s in shapes]
    universe = parts.select(F.explode(F.array(*keys)).alias("key")).dropna().distinct().checkpoint()
    lists = {
        action: build_cascade(rules.where(F.col("action") == action).select(F.col("rule").alias("key")), universe, **filter_options)
        for action in ("allow", "block")
    }
    found = []
    for key, shape in zip(keys, shapes, strict=True):
        action = F.when(lists["block"].contains(key), "block").when(lists["allow"].contains(key), "allow")
        rank = F.struct(F.length(key).alias("length"), F.lit(-shape["length"]).alias("host"), key.alias("rule"), action.alias("action"))
        found.append(F.when(key.isNotNull() & action.isNotNull(), rank))
    best = F.array_max(F.array(*found))
    return parts.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict")
    )
