"""What the operators share: clean inputs, intermediate tables, native spans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargopulse.session import new_work_dir

#: Words are runs of anything but the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"

#: Word boundaries at which byte-level tokenizers always cut a text: one space
#: between two characters that are not white space. The space belongs to the
#: word after it.
LONE_SPACE = re.compile(r" (?=\S)(?<=\S )")

#: Spans handled together. Folding copies what it has so far at each step, so long arrays are folded in blocks.
BLOCK = 128

#: What a worker remembers of single words: so many, and none longer than that.
MEMORY_WORDS, MEMORY_LENGTH = 200_000, 64


def forget(known: dict, new: list) -> None:
    """Drop new words that are long, or all of them once the memory is full.

    Frequent words come early in a text and so stay known.
    """
    full = len(known) > MEMORY_WORDS
    for word in new:
        if full or len(word) > MEMORY_LENGTH:
            del known[word]


def texts(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and the named columns only."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"), *more)


#: Folders written since the innermost ``passing_tables`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``written`` wrote inside this block when it ends.

    Results that are still needed must have been stored elsewhere by then.
    """
    paths: list[str] = []
    token = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in paths:
            delete_table(spark, path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back.

    This cuts the lineage: work behind it is not repeated when it is read
    more than once or when an executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    if (paths := _passing.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text that is not null, as a long."""
    return F.size(F.filter(F.split(text, WORD_GAP), lambda w: w != "")).cast("long")


def found_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, in order; with ``keep`` only those it holds for.

    An array of structs ``start``, ``end`` (code points, end exclusive) and
    ``value``. The text between matches and the matches themselves alternate,
    so adding up their lengths gives the positions. The pattern must not
    match an empty string.
    """
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )

    def placed(parts: Column) -> Column:
        add = lambda total, pair: total + F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))
        sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), add))
        return once(sizes, lambda n: F.flatten(F.transform(parts, lambda part, b: spans(part, F.aggregate(F.slice(n, 1, b), F.lit(0), lambda x, y: x + y)))))

    def spans(part: Column, begin: Column) -> Column:
        zero = named(at=begin, found=none)
        return F.aggregate(part, zero, step, lambda state: state["found"])

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.concat(state["found"], F.array(named(start=start, end=end, value=pair["value"])))
        if keep:
            found = F.when(keep(pair["value"]), found).otherwise(state["found"])
        return F.when(pair["value"].isNull(), state).otherwise(named(at=end, found=found))

    short = lambda x: F.size(x) <= 8 * BLOCK  # too few for copying to matter
    return once(pairs, lambda x: F.when(short(x), spans(x, F.lit(0))).otherwise(once(blocks(x), placed)))


def blocks(items: Column) -> Column:
    """An array that is not empty, cut into arrays of up to ``BLOCK`` items."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda b: F.slice(items, b * BLOCK + 1, BLOCK))


def named(**fields: Column) -> Column:
    """A struct that keeps its names also beside a generator."""
    return F.named_struct(*(x for name, value in fields.items() for x in (F.lit(name), value)))


def replaced(text: Column, spans: Column, put: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` with something else in the place of ``spans``, structs that begin with ``start`` and ``end``.

    ``put(span, low, high)`` gives what stands for the code points from
    ``low`` to ``high``: those of the span that no earlier one has covered.
    """

    def joined(parts: Column) -> Column:
        reach = F.transform(parts, lambda part: F.array_max(F.transform(part, lambda s: s["end"])))
        return once(reach, lambda ends: F.array_join(F.transform(parts, lambda part, b: one(parts, ends, part, b)), ""))

    def begin(parts: Column, ends: Column, b: Column) -> Column:
        """Where a block's piece of the text begins: behind all spans of earlier blocks."""
        return F.when(b == 0, 0).otherwise(F.greatest(F.get(parts, b)[0]["start"], F.array_max(F.slice(ends, 1, b))))

    def one(parts: Column, ends: Column, part: Column, b: Column) -> Column:
        high = F.when(b + 1 < F.size(parts), begin(parts, ends, b + 1)).otherwise(F.length(text))
        bounds = named(low=begin(parts, ends, b), high=high)
        piece = once(bounds, lambda x: named(low=x["low"], text=F.substring(text, x["low"] + 1, x["high"] - x["low"])))
        return once(piece, lambda x: filled(x, part))

    def filled(piece: Column, part: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            low, high = F.greatest(s["start"], state["at"]), F.greatest(s["end"], state["at"])
            gap = F.substring(piece["text"], state["at"] - piece["low"] + 1, low - state["at"])
            return named(at=high, done=F.concat(state["done"], gap, put(s, low, high)))

        start = named(at=piece["low"], done=F.lit(""))
        rest = lambda state: F.substring(piece["text"], state["at"] - piece["low"] + 1, F.length(piece["text"]))
        return F.aggregate(part, start, step, lambda state: F.concat(state["done"], rest(state)))

    return F.when(F.size(spans) > 0, once(once(F.array_sort(spans), blocks), joined)).otherwise(text)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]
