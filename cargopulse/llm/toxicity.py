"""Score texts for toxicity with a sparse linear model over hashed word features.

A text has a feature for each of its words, word stems, neighbouring word
pairs and pairs of words with others between them. FTRL-proximal logistic
regression learns their weights: every weight has a learning rate of its own,
and an L1 penalty keeps all but the telling ones at zero, so that the model is
small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import texts

#: Features are hashed to so many bits.
HASH_BITS = 22
#: Letters of a word that its inflected forms share.
STEM_LETTERS = 5
#: How far apart the two words of a pair stand.
PAIR_DISTANCES = (1, 2, 3)
#: Characters of text that are turned into features at once.
PIECE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of words: digits, lower-case letters and everything beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that have one, and the log-odds of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _pieces(text: str) -> Iterator[str]:
    """Cut a very long text at spaces; pieces overlap by some words, so that no pair is lost."""
    start = 0
    while len(text) - start > PIECE:
        cut = text.rfind(" ", start + PIECE // 2, start + PIECE)
        if cut < 0:
            cut = start + PIECE
        yield text[start:cut]
        start = cut
        for _ in range(PAIR_DISTANCES[-1]):
            start = max(text.rfind(" ", cut - PIECE // 4, start), start - PIECE // 4)
    yield text[start:]


def _powers(size: int, base: np.uint64) -> np.ndarray:
    powers = np.full(size, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class TextFeatures:
    """Hashed features of texts; working on bytes, not on single words, keeps it fast.

    A word's hash is the sum of its bytes times powers of an odd number. Sums
    up to each byte give that of every word, moved back to the first power.
    """

    def __init__(self) -> None:
        self.powers = self.inverse = np.empty(0, np.uint64)

    def __call__(self, texts_: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Features, repeats included, and the position of the text of each, for some texts at a time."""
        waiting: list[bytes] = []
        owners: list[int] = []
        size = 0
        for owner, text in enumerate(texts_):
            for piece in _pieces(text):
                if size + len(piece) > PIECE and waiting:
                    yield self._features(waiting, np.array(owners))
                    waiting, owners, size = [], [], 0
                waiting.append(piece.lower().encode())
                owners.append(owner)
                size += len(piece)
        if waiting:
            yield self._features(waiting, np.array(owners))

    def _features(self, pieces: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join([b"", *pieces, b""]), np.uint8)
        if len(data) > len(self.powers):
            self.powers, self.inverse = (_powers(2 * len(data), np.uint64(b)) for b in (_ODD, pow(int(_ODD), -1, 2**64)))
        edges = np.flatnonzero(np.diff(_IN_WORD[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        letter_starts = np.flatnonzero((data & 0xC0) != 0x80)
        stem_ends = letter_starts[np.minimum(np.searchsorted(letter_starts, starts) + STEM_LETTERS, len(letter_starts) - 1)]
        up_to = np.cumsum(np.concatenate([[np.uint64(0)], (data + np.uint64(1)) * self.powers[: len(data)]]), dtype=np.uint64)
        words = (up_to[ends] - up_to[starts]) * self.inverse[starts]
        stems = (up_to[np.minimum(ends, stem_ends)] - up_to[starts]) * self.inverse[starts] + np.uint64(1)
        words ^= words >> np.uint64(32)
        piece = np.searchsorted(np.cumsum([len(p) + 1 for p in pieces]), starts)
        hashes, owner = [words, stems], [piece, piece]
        for distance in PAIR_DISTANCES:
            same = piece[distance:] == piece[:-distance]
            pair = words[:-distance] * np.uint64(2 * distance + 1) + words[distance:] * _ODD
            hashes.append(pair[same])
            owner.append(piece[distance:][same])
        mixed = np.concatenate(hashes)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32), owners[np.concatenate(owner)]


class FtrlProximal:
    """Logistic regression that learns from one example at a time."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << HASH_BITS) + 1)  # the last one is the bias, which has no penalty
        self.n = np.zeros_like(self.z)

    def weights(self, features: np.ndarray) -> np.ndarray:
        z = self.z[features]
        over = np.maximum(np.abs(z) - np.where(features == len(self.z) - 1, 0.0, self.l1), 0.0)
        return -np.sign(z) * over / ((self.beta + np.sqrt(self.n[features])) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        """``features`` are distinct."""
        features = np.append(features, len(self.z) - 1)
        weights = self.weights(features)
        error = _probability(weights.sum()) - label
        n = self.n[features]
        self.z[features] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * weights
        self.n[features] = n + error * error


#: Log-odds are cut off here.
FARTHEST = 35.0


def _probability(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -FARTHEST, FARTHEST)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0) -> ToxicityModel:
    """Learn from labelled texts, at most ``max_examples`` of them, chosen by a seeded hash.

    ``docs`` has ``doc_id`` and ``text`` (null: empty), ``labels`` has
    ``doc_id`` and ``toxic``, 0 or 1; rows with a null in either are left out.
    The bounded examples are learned one after the other in one task, in an
    order that does not depend on how rows are stored. Without examples every
    text scores 0.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), order.alias("place"))
    chosen = F.broadcast(usable.orderBy("place", "doc_id", "toxic").limit(max_examples))
    examples = texts(docs).join(chosen, "doc_id").select("place", "doc_id", "toxic", "text")
    in_order = examples.repartition(1).sortWithinPartitions("place", "doc_id", "toxic", F.xxhash64("text"))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of, model = TextFeatures(), FtrlProximal()
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for text, features in _by_text(features_of, batch.column("text").to_pylist()):
                model.learn(features, toxic[text])
        used = np.flatnonzero(np.abs(model.z[:-1]) > model.l1)
        bias = model.weights(np.array([len(model.z) - 1]))[0]
        columns = [pa.array([used.astype(np.int32)]), pa.array([model.weights(used)]), pa.array([bias])]
        yield pa.RecordBatch.from_arrays(columns, ["features", "weights", "bias"])

    found = in_order.select("toxic", "text").mapInArrow(learn, "features array<int>, weights array<double>, bias double").collect()
    learned = [row for row in found if row["bias"]]  # empty partitions learn nothing
    if not learned:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -FARTHEST)
    return ToxicityModel(np.array(learned[0]["features"], np.int32), np.array(learned[0]["weights"]), learned[0]["bias"])


def _by_text(features_of: TextFeatures, batch: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and distinct features; a very long text comes in several parts."""
    for features, owner in features_of(batch):
        both = np.unique(owner.astype(np.int64) << HASH_BITS | features)
        owner, features = both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for part in np.split(np.arange(len(owner)), cuts):
            if len(part):
                yield int(owner[part[0]]), features[part]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every text, one row out for each row in.

    A feature counts once however often a text has it. Null and empty texts
    have none and score the same as any text without a telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = texts(docs)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of, weights = TextFeatures(), np.zeros(1 << HASH_BITS, np.float32)
        weights[shared.value.features] = shared.value.weights
        for batch in batches:
            telling = [np.empty(0, np.int64)]
            for features, owner in features_of(batch.column("text").to_pylist()):
                used = weights[features] != 0
                telling.append(owner[used] << HASH_BITS | features[used])
            found = np.unique(np.concatenate(telling))
            sums = np.bincount(found >> HASH_BITS, weights[found & ((1 << HASH_BITS) - 1)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_probability(sums + shared.value.bias))], ["doc_id", "score"])

    return source.mapInArrow(score, f"doc_id {dict(source.dtypes)['doc_id']}, score double")
