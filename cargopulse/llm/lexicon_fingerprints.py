"""Fingerprints of documents from the terms that tell texts apart.

Very frequent terms say little about a text and very rare ones are often
typing errors, so only terms inside a band of document frequency count. This
lexicon is dealt at random into subsets of halving size. The sorted distinct
terms that a text has in one subset give one hash; small edits change only
the hashes of the subsets they touch. The small subsets serve long texts,
which meet every large one, and the large subsets serve short texts.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import WORD_GAP, once, texts

#: Subsets at each level; a term falls in level n with a chance of 1 / 2**(n + 1).
SUBSETS, LEVELS = 8, 12
#: Characters of a fingerprint for each subset: two for the subset, four of the hash.
ITEM = 6
#: Stands for the subset in the fingerprint of a text without terms in the lexicon.
NO_SUBSET = "FF"


def term_hashes(text: Column) -> Column:
    """Distinct 64-bit hashes of the lower-cased words of a text."""
    words = F.filter(F.split(F.lower(text), WORD_GAP), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame, min_share: float = 0.0005, max_share: float = 0.03) -> DataFrame:
    """Terms in at least ``min_share`` and at most ``max_share`` of all distinct texts.

    Copies of a text count once, so a much copied text keeps its terms.
    Returns ``term`` (hash), ``subset`` and ``n_docs``. If texts have
    ``d`` distinct terms on average, at most ``d / min_share`` terms can be
    frequent enough, however many texts there are; that bounds the table.
    A term needs two texts at least.
    """
    docs = texts(docs)
    n_docs = docs.select(F.countDistinct(F.sha2("text", 256))).first()[0]
    counted = docs.select("text").distinct().select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_docs"))
    dealt = F.xxhash64(F.lit("subset"), F.col("term"))
    # The count of trailing ones in random bits halves the chance with each level.
    level = F.lit(LEVELS - 1)
    for n in reversed(range(LEVELS - 1)):
        level = F.when(F.getbit(dealt, F.lit(n)) == 0, n).otherwise(level)
    subset = level * SUBSETS + F.pmod(F.shiftright(dealt, 32), F.lit(SUBSETS))
    return counted.where(F.col("n_docs").between(max(2, min_share * n_docs), max_share * n_docs)).select(
        "term", subset.cast("int").alias("subset"), "n_docs"
    )


def fingerprint(docs: DataFrame, lexicon: DataFrame, keys: list[str], carried: tuple[str, ...] = ()) -> DataFrame:
    """``fingerprint`` of each text, beside ``keys`` and the ``carried`` columns.

    The fingerprint lists the subsets that the text has terms in, six
    characters each, in order. Equal texts have equal fingerprints. A text
    without terms in the lexicon gets a hash of all its terms instead, which
    is like no other fingerprint; one without any terms, such as a null or
    empty text, has an empty fingerprint. Rows with equal ``keys`` must be copies and give one row.
    """
    # Terms pack the subset into the upper bits, so that sorting brings a subset's terms together.
    packed = F.shiftleft("subset", 24) + F.shiftrightunsigned("term", 40).cast("int")
    marked = lexicon.select("term", packed.alias("packed"))
    marker = docs.sparkSession.createDataFrame([(0, -1)], "term long, packed int")  # one row stays of every text
    rows = docs.select(*keys, *carried, term_hashes(F.coalesce("text", F.lit(""))).alias("terms"))
    whole = F.when(F.size("terms") > 0, F.xxhash64(F.sort_array("terms"))).alias("whole")
    rows = rows.select(*keys, *carried, whole, F.explode(F.concat(F.array(F.lit(0).cast("long")), "terms")).alias("term"))
    carried = (*carried, "whole")
    found = rows.join(F.broadcast(marked.unionByName(marker)), "term")  # bounded by build_lexicon
    found = found.select(*keys, "packed", *(F.when(F.col("packed") < 0, F.col(c)).alias(c) for c in carried))
    grouped = found.groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.collect_list("packed"))).alias("terms"), *(F.max(c).alias(c) for c in carried)
    )
    instead = F.regexp_replace(F.lpad(F.hex("whole"), 16, "0"), f"(.{{{ITEM - 2}}})", f"{NO_SUBSET}$1")
    marks = F.when(F.size("terms") > 1, _hashed(F.col("terms"))).otherwise(F.coalesce(instead, F.lit("")))
    return grouped.select(*keys, *carried, marks.alias("fingerprint")).drop("whole")


def _hashed(terms: Column) -> Column:
    """Fold sorted packed terms into one item for each subset."""

    def item(state: Column) -> Column:
        text = F.concat(F.lpad(F.hex(state["subset"]), 2, "0"), F.right(F.hex(state["hash"]), F.lit(ITEM - 2)))
        return F.when(state["subset"] < 0, "").otherwise(F.lpad(text, ITEM, "0"))

    def step(state: Column, term: Column) -> Column:
        subset = F.shiftright(term, 24)
        same = subset == state["subset"]
        return F.struct(
            subset.alias("subset"),
            F.when(same, F.xxhash64(state["hash"], term)).otherwise(F.xxhash64(term)).alias("hash"),
            F.when(same, state["done"]).otherwise(F.concat(state["done"], item(state))).alias("done"),
        )

    start = F.struct(F.lit(-1).alias("subset"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("done"))
    return F.aggregate(terms, start, step, lambda state: F.concat(state["done"], item(state)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1.

    The share of equal hashes among the subsets in use. Only levels that
    leave a subset unused by both texts count: where every subset holds
    several terms, a single edit would change them all.
    """

    numbers = F.sequence(F.lit(0), F.lit(SUBSETS * LEVELS - 1))

    def items(fingerprint: Column) -> Column:
        used = F.slice(numbers, 1, (F.length(fingerprint) / ITEM).cast("int"))
        return F.transform(used, lambda i: F.substring(fingerprint, i * ITEM + 1, F.lit(ITEM)))

    def levels(parts: Column) -> Column:
        return F.transform(parts, lambda x: F.floor(F.conv(F.substring(x, 1, 2), 16, 10).cast("int") / SUBSETS))

    def share(both: Column) -> Column:
        """Of the levels (one entry a subset) of all subsets in use and of equal ones."""
        counts = F.transform(
            F.sequence(F.lit(0), F.lit(LEVELS - 1)),
            lambda n: F.struct(
                F.size(F.filter(both["used"], lambda x: x == n)).alias("used"), F.size(F.filter(both["equal"], lambda x: x == n)).alias("equal")
            ),
        )
        open_ = F.filter(counts, lambda c: c["used"] < SUBSETS)
        total = F.struct(F.lit(0).alias("used"), F.lit(0).alias("equal"))
        add = F.aggregate(
            open_, total, lambda t, c: F.struct((t["used"] + c["used"]).alias("used"), (t["equal"] + c["equal"]).alias("equal"))
        )
        return once(add, lambda t: F.when(t["used"] > 0, t["equal"] / t["used"]).otherwise(0.0))

    def compare(x: Column) -> Column:
        used = F.array_distinct(F.transform(F.concat(x["a"], x["b"]), lambda item: F.substring(item, 1, 2)))
        return F.struct(levels(used).alias("used"), levels(F.array_intersect(x["a"], x["b"])).alias("equal"))

    split = F.struct(items(a).alias("a"), items(b).alias("b"))
    return F.when(a == b, F.lit(1.0)).otherwise(once(once(split, compare), share))
