"""Byte-level BPE: encode texts by merge ranks and decode ids to bytes.

The words of many texts are encoded together. An index from each token pair
to the places where it stands lets every merge be replayed in rank order, at
all those places together; a merge changes only the pairs beside it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cargopulse.llm.common import LONE_SPACE, forget, texts

#: Cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its number."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Merges:
    """Which pairs of tokens merge, and into what; a token's number is also the rank of its merge."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        table = np.array([s for s in splits if s[0] is not None and s[1] is not None], np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(table[order, 2], self.NONE).astype(np.int32)
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int32)
        #: Whether a merged token only takes part in merges of higher rank.
        self.rising = bool((table[:, 2] > table[:, :2].max(axis=1)).all())

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``NONE`` where they do not merge."""
        key = first.astype(np.int64) << 32 | second
        at = self.keys.searchsorted(key)
        return np.where(self.keys[at] == key, self.ranks[at], self.NONE)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each word, packed; every word is encoded for itself.

    An index holds the places of each pair that merges. From the lowest rank
    up, a merge is applied at all of its places together, and only the pairs
    beside them are looked up anew.
    """
    ends = np.cumsum([0, *map(len, words)])
    n = int(ends[-1])  # also the place that stands for no neighbour
    token = np.append(merges.bytes[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
    left, right = np.arange(-1, n), np.arange(1, n + 2)
    left[ends], right[ends - 1], right[n] = n, n, n
    rank_at = merges.of(token, token[right])
    order = np.argsort(rank_at, kind="stable")
    found, starts = np.unique(rank_at[order], return_index=True)
    places = {int(rank): [order[a:b]] for rank, a, b in zip(found, starts, [*starts[1:], n + 1], strict=True) if rank != merges.NONE}
    added: dict[int, list[int]] = {}
    queue = list(places)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        at = np.concatenate([*places.pop(rank, ()), np.array(added.pop(rank, ()), np.int64)])
        at = at[rank_at[at] == rank]  # earlier merges have taken the others
        at.sort()
        at = at[np.append(True, at[1:] != at[:-1])[: len(at)]]
        if not merges.rising:  # a merge may have to wait for another one in its word
            first = np.unique(ends.searchsorted(at, "right"), return_index=True)[1]
            if len(first) < len(at):
                places[rank] = [np.delete(at, first)]
                heapq.heappush(queue, rank)
            at = at[first]
        elif (shared := right[at[:-1]] == at[1:]).any():  # of pairs in a row every other one merges
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(np.append(False, shared), 0, place))) % 2 == 0]
        gone = right[at]
        beyond = right[gone]
        token[at], token[gone], rank_at[gone] = rank, -1, merges.NONE
        right[at], left[beyond] = beyond, at
        beside = np.concatenate([left[at], at])
        rank_at[beside] = new = merges.of(token[beside], token[right[beside]])
        merging = new != merges.NONE
        for higher, place in zip(new[merging].tolist(), beside[merging].tolist(), strict=True):
            if higher in added:
                added[higher].append(place)
            else:
                added[higher] = [place]
                if higher not in places:
                    heapq.heappush(queue, higher)
    kept = token[:n] >= 0
    packed = token[:n][kept].astype("<u4").tobytes()
    return [packed[a:b] for a, b in pairwise((4 * np.append(0, np.cumsum(kept))[ends]).tolist())]


class ByteBpe:
    """Encoder and decoder for one set of ranks; ids are packed as unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN, merges: Merges | None = None):
        self.ranks = ranks
        self.merges = merges or Merges(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces_of = regex.compile(split_pattern).findall
        self.by_word = split_pattern == SPLIT_PATTERN  # which always cuts at a lone space
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _packed(self, texts_: Iterable[str]) -> list[bytes]:
        split = [self.pieces_of(text) for text in texts_]
        new = list({piece for pieces in split for piece in pieces if piece not in self.pieces})
        raw = [piece.encode() for piece in new]
        unknown = [i for i, piece in enumerate(raw) if piece not in self.ranks]
        ids = [self.ranks.get(piece, 0).to_bytes(4, "little") for piece in raw]
        for i, found in zip(unknown, replay_merges([raw[i] for i in unknown], self.merges), strict=True):
            ids[i] = found
        self.pieces.update(zip(new, ids, strict=True))
        known = self.pieces.__getitem__
        packed = [b"".join(map(known, pieces)) for pieces in split]
        forget(self.pieces, new)
        return packed

    def encode(self, batch: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if not self.by_word:
            return self._packed(batch)
        split = [LONE_SPACE.split(text) for text in batch]
        heads = self._packed(words[0] for words in split)
        new = list(set().union(*(set(words[1:]).difference(self.words) for words in split)))
        self.words.update(zip(new, self._packed(f" {word}" for word in new), strict=True))
        known = self.words.__getitem__
        packed = [head + b"".join(map(known, words[1:])) for head, words in zip(heads, split, strict=True)]
        forget(self.words, new)
        return packed

    def decode(self, packed: bytes) -> bytes:
        ids = array("I")
        ids.frombytes(packed)
        return b"".join(map(self.tokens.__getitem__, ids))


def _slices(batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds a bounded amount of text, one row at least."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            if row > start and size + length > n_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)


def encode_texts(docs: DataFrame, ranks_path: str, split_pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again, one row out for each row in.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (array of int; null unless
    ``keep_ids``), ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes). A null
    text counts as empty: no tokens. Special strings are ordinary text.
    ``docs`` needs ``doc_id`` and ``text``.
    """
    with open(ranks_path, "rb") as file:
        ranks = read_ranks(file.read())
    shared = docs.sparkSession.sparkContext.broadcast((ranks, Merges(ranks)))
    source = texts(docs)
    doc_type = pa.int64() if dict(source.dtypes)["doc_id"] == "bigint" else None

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, merges = shared.value
        coder = ByteBpe(ranks, split_pattern, merges)
        for batch in _slices(batches):
            packed = coder.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id") if doc_type is None else batch.column("doc_id").cast(doc_type),
                    pa.array([len(p) // 4 for p in packed], pa.int64()),
                    ids if keep_ids else pa.nulls(len(packed), ids.type),
                    pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                    pa.array([hashlib.sha256(coder.decode(p)).hexdigest() for p in packed]),
                ],
                ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
            )

    doc_id = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string")
