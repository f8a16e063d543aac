"""Group spelling variants: words one edit apart, led by the more frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by a
squared distance of at most two. Words are therefore held in blocks of equal
length, and one matrix product gives the distances of all words of two
adjacent blocks. Only pairs at most two apart have their letters compared.

To multiply few blocks, the alphabet is dealt into four parts. An edit
changes at most two of them, so that two near words agree in the counts of
the two others: words that do so meet, for each pair of parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import texts, written

#: Runs of basic and accented Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"

PARTS = 4
#: Pairs of parts that near words may agree in, as two flags in a row of flags.
AGREEMENTS = np.array([[part in pair for part in range(PARTS)] for pair in combinations(range(PARTS), 2)])

#: Words that meet in one place on average, and at most.
MEET_WORDS, MOST_WORDS = 1000, 4000
#: Rows of a matrix product that are looked through at once.
STRIP = 1024


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters, A-Z in lower case; null texts have none."""
    runs = texts(docs).select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    # Most words have no capital, which lower() tells at once.
    lower = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", capitals, capitals.lower()))
    return runs.select("doc_id", lower.alias("word"))


def frequent_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n``, without short and rare words."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of all words in a row as code points, and each word's length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), lengths


def part_sums(words: list[str]) -> np.ndarray:
    """For each word and part of the alphabet a number that depends on the letter counts only."""
    letters, lengths = _letters(words)
    # Cubes, as sums of the code points themselves agree too often.
    value = letters.astype(np.uint64) ** np.uint64(3) * np.uint64(0x9E3779B97F4A7C15)
    ends = np.cumsum(lengths)
    sums = np.zeros((len(words), PARTS), np.uint64)
    for part in range(PARTS):
        up_to = np.concatenate([[np.uint64(0)], np.cumsum(np.where(letters % PARTS == part, value, np.uint64(0)), dtype=np.uint64)])
        sums[:, part] = up_to[ends] - up_to[ends - lengths]
    return sums


def _one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced, or one inserted, letter."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    before = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + behind >= length


def near_pairs(words: list[str], agreement: int, sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of words one edit apart for which this is the first agreement.

    With ``sides`` only pairs of words on different sides.
    """
    letters, lengths = _letters(words)
    alphabet, codes = np.unique(letters, return_inverse=True)
    part_of = alphabet[:, None] % PARTS == np.arange(PARTS)
    starts = np.cumsum(lengths) - lengths
    blocks = {}
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        block = codes[starts[rows][:, None] + np.arange(length)]
        counts = np.zeros((len(rows), len(alphabet)), np.float32 if length < 2000 else np.float64)
        np.add.at(counts, (np.arange(len(rows))[:, None], block), 1)
        blocks[length] = rows, block, counts, (counts * counts).sum(axis=1)

    found = [np.empty((2, 0), np.int64)]
    for length, (rows, block, counts, norms) in blocks.items():
        for other, distance in ((length, 2), (length + 1, 1)):
            if other not in blocks:
                continue
            rows2, block2, counts2, norms2 = blocks[other]
            for at in range(0, len(rows), STRIP):
                distances = norms[at : at + STRIP, None] + norms2 - 2 * counts[at : at + STRIP] @ counts2.T
                i, j = np.nonzero(distances == distance)
                i += at
                keep = _one_edit(block[i], block2[j]) & ((other != length) | (i < j))
                if sides is not None:
                    keep &= sides[rows[i]] != sides[rows2[j]]
                i, j = i[keep], j[keep]
                changed = (counts[i] != counts2[j]) @ part_of
                agreed = ~(changed[:, None] & AGREEMENTS).any(axis=2)
                first = agreed.argmax(axis=1) == agreement
                found.append(np.stack([rows[i[first]], rows2[j[first]]]))
    return tuple(np.concatenate(found, axis=1))


def _places(vocabulary: DataFrame, n_places: int) -> DataFrame:
    """Each word with one ``place`` for every agreement; near words share a place for one of them."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = part_sums(batch.column("word").to_pylist())
            for agreement, (one, two) in enumerate(np.nonzero(flags)[0] for flags in AGREEMENTS):
                places = (sums[:, one] * np.uint64(31) + sums[:, two]) % np.uint64(n_places)
                columns = [*batch.columns, pa.array(np.full(len(sums), agreement, np.int32)), pa.array(places.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "agreement", "place"])

    return vocabulary.select("word", "n").mapInArrow(place, "word string, n long, agreement int, place long")


def _split(placed: DataFrame) -> DataFrame:
    """Split crowded places into tiles and let every two tiles meet in a place of their own."""
    place = ["agreement", "place"]
    crowded = placed.groupBy(*place).count().where(F.col("count") > MOST_WORDS)
    tiles = crowded.select(*place, F.ceil(F.col("count") * 2 / MOST_WORDS).alias("tiles"))
    tiled = placed.join(tiles, place, "left").withColumn("tile", F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1))))
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("tiles", F.lit(1)) - 1)))
    return met.select(*place, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "word", "n", "tile")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of words that are one edit apart.

    ``vocabulary`` has distinct ``word`` and ``n``; it is read more than once.
    """
    n_places = max(1, vocabulary.count() // MEET_WORDS)
    meeting = _split(_places(vocabulary, n_places)).groupBy("agreement", "place", "low", "high")
    groups = meeting.agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("n"), F.collect_list("tile").alias("tiles"))

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                words, n = get("words").values, get("n").values
                sides = get("tiles").values.to_numpy() if get("low") != get("high") else None
                i, j = near_pairs(words.to_pylist(), get("agreement").as_py(), sides)
                both, near = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                yield pa.RecordBatch.from_arrays([words.take(both), words.take(near), n.take(near)], ["word", "near", "near_n"])

    return groups.select("agreement", "low", "high", "words", "n", "tiles").mapInArrow(pairs, "word string, near string, near_n long")


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` as far as it goes, twice as far in each round."""
    links = written(links, "spelling-links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-links")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(vocabulary: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Group words with the frequent words that they are likely variants of.

    ``vocabulary`` has distinct words ``word`` that are not null and their
    number of occurrences ``n``. Two words are near if one inserted, deleted or
    replaced letter turns one into the other. The ``form`` of a word is the most
    frequent near word (on a tie the first in code-point order) if that is at
    least ``ratio`` times as frequent; ``ratio`` must be above 1. ``root`` is
    the last word on the way from form to form, the word itself without a form.
    Returns these with ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    vocabulary = written(vocabulary.select("word", "n"), "vocabulary")
    most = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("most")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), most)
    has_form = -F.col("most.n") >= F.col("n") * ratio
    forms = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("most.near")).alias("form"), F.when(has_form, -F.col("most.n")).alias("form_n")
    )
    forms = written(forms, "spelling-forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
