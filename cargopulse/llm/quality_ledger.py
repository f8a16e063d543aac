"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule evaluated once on the
measurements; the ledger stores both, the failures as one bit a rule. What
to keep is decided afterwards: a policy is a named version of a set of
rules, applied as a bit mask, and the effect of taking a rule out of a policy
follows from counting bit patterns, without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargopulse.llm.common import texts

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "longest_word")


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space. Repeated words are
    those inside a window of three words that occurs at least twice.
    """
    raw = text.encode()
    words = raw.split()  # on bytes this splits at the six ASCII white-space characters only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        max(map(len, words), default=0),
    )


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails`` is true of the measures. Its bit never changes."""

    name: str
    bit: int
    fails: Callable[[], Column]


RULES = (
    Rule("too_short", 0, lambda: F.col("n_words") < 50),
    Rule("repeated_words", 1, lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", 2, lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", 3, lambda: 100 * F.col("n_dup_lines") > 40 * F.col("n_lines")),
    Rule("word_length", 4, lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
    Rule("giant_word", 5, lambda: F.col("longest_word") > 1000),
)


@dataclass(frozen=True)
class Policy:
    """A version of what to reject: the rules named, each on its own."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {rule.name: 1 << rule.bit for rule in rules}
        return reduce(int.__or__, (bits[name] for name in self.rules), 0)

    def keeps(self, rules: tuple[Rule, ...] = RULES) -> Column:
        return F.col("fail_bits").bitwiseAND(F.lit(self.mask(rules)).cast("long")) == 0


BASE = Policy("base-1", ("too_short", "repeated_words"))
DEFAULT = Policy("prose-1", ("too_short", "repeated_words", "symbols", "repeated_lines", "word_length", "giant_word"))


def quality_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the measures and ``fail_bits``, one row for each row of ``docs``.

    Columns named in ``carry`` come along, so that a filter on the ledger
    needs no join with the documents. A null text counts as empty: it has no words and fails ``too_short``.
    ``docs`` needs ``doc_id`` and ``text``.
    """
    source = texts(docs, *(docs[name].alias(f"carried_{name}") for name in carry))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(measure(text.as_py()) for text in batch.column("text")), strict=True)) or [()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *batch.columns[2:], *(pa.array(values, pa.int64()) for values in found)],
                ["doc_id", *source_names[2:], *MEASURES],
            )

    source_names = source.columns
    schema = T.StructType([source.schema["doc_id"], *source.schema.fields[2:], *(T.StructField(name, T.LongType()) for name in MEASURES)])
    bits = [F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in rules]
    ledger = source.mapInArrow(measured, schema).withColumn("fail_bits", reduce(Column.bitwiseOR, bits))
    return ledger.select("doc_id", *MEASURES, "fail_bits", *(F.col(f"carried_{name}").alias(name) for name in carry))


def ablation(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy does: ``version``, ``rule``, ``n_failed``, ``n_failed_alone``.

    ``n_failed_alone`` documents would be kept if the policy lacked the rule.
    Documents are counted by bit pattern first, of which there are few.
    """
    patterns = ledger.select(F.col("fail_bits").bitwiseAND(F.lit(policy.mask(rules)).cast("long")).alias("bits")).groupBy("bits").count()
    named = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if r.name in policy.rules)))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "count", named.alias("r"))
        .groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )
