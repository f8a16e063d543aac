"""Exact similarity join of documents on their sets of word n-grams.

Two sets of the wanted Jaccard similarity differ in few n-grams. If the
n-grams are dealt into more segments than that, by a hash, some segment must
be the same in both sets. So each document is indexed under its segments,
and only documents that share one are compared. Sets are banded by size,
because larger sets may differ in more n-grams and need more segments.

* A document looks for partners under the segments that hold most n-grams,
  as many as the pigeonhole argument needs; thin segments are often shared
  by chance. The band has some to spare for this.
* Small sets have thin segments only. Where that would cost more, they get
  half as many segments, each also indexed with any one n-gram left out.

Documents that share a segment are compared by parity sketches, which never
rule out a true link, and what is left falls into families. Each family is
then compared on the full sets. Both steps search outwards from one document
after the other and put aside what they have reached, so a large group of
near copies costs far less than all its pairs, and yields a tree of links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import texts, written
from cargopulse.llm.components import connected_components

INDEXED, LOOKS = 1, 2
#: Words a worker remembers the hashes of.
MEMORY_WORDS = 300_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of word n-grams as sorted 64-bit hashes."""

    def __init__(self, n: int):
        self.n = n
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()  # on bytes both keep to ASCII
        if not words:
            return np.empty(0, np.uint64)
        if len(self.words) > MEMORY_WORDS:
            self.words.clear()
        for word in set(words).difference(self.words):
            self.words[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        width = min(self.n, len(words))
        grams = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i])
        return np.unique(grams)


@dataclass(frozen=True)
class Band:
    """Set sizes from ``low`` to ``high`` and how sets of these sizes are indexed."""

    number: int
    low: int
    high: int
    segments: int
    leaves_one_out: bool


@dataclass(frozen=True)
class Plan:
    """Bands for a similarity of at least ``percent`` / 100."""

    percent: int
    spare: float = 0.15

    def differ(self, a: int, b: int) -> int:
        """The most n-grams in which linked sets of these sizes can differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    @lru_cache(maxsize=4096)
    def band(self, number: int) -> Band:
        low = 1 if number == 0 else self.band(number - 1).high + 1
        high = low * 100 // self.percent
        differ = self.differ(high, high)
        plain, halved = differ + 1 + max(1, round(self.spare * (differ + 1))), -(-(differ + 1) // 2)

        def cost(rows: float, segments: int) -> float:
            """Index rows, and more for segments so thin that strangers share them."""
            return rows * (1 + 50 * np.exp(-low / segments))

        one_out = cost(halved + high, halved) < cost(plain, plain)
        return Band(number, low, high, halved if one_out else plain, one_out)

    @lru_cache(maxsize=65536)
    def number(self, size: int) -> int:
        number = 0
        while self.band(number).high < size:
            number += 1
        return number

    def keys(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index keys of a set and what each is for: being found, looking, or both."""
        size, keys, roles = len(grams), [], []
        largest = size * 100 // self.percent
        own = self.number(size)
        for number in range(own, self.number(largest) + 1):
            band = self.band(number)
            differ = self.differ(size, min(largest, band.high))
            if differ == 0 and (number > own or self.differ(band.high, band.high) == 0):
                continue  # only equal sets link
            seed = np.uint64(number + 1) << np.uint64(40)
            mixed = _mix(grams ^ seed)
            segment = (mixed >> np.uint64(20)) % np.uint64(band.segments)
            order = np.argsort(segment)
            counts = np.bincount(segment.astype(np.int64), minlength=band.segments)
            sums = np.zeros(band.segments, np.uint64)
            starts = np.cumsum(counts) - counts
            sums[counts > 0] = np.add.reduceat(mixed[order], starts[counts > 0])
            places = _mix(np.arange(band.segments, dtype=np.uint64) + seed)
            if band.leaves_one_out:
                held = segment.astype(np.int64)
                found = np.concatenate([_mix(sums ^ places), _mix((sums[held] - mixed) ^ places[held])])
                role = np.full(len(found), INDEXED | LOOKS if number == own else LOOKS, np.int8)
            else:
                found = _mix(sums ^ places)
                looks = np.argsort(-counts, kind="stable")[: differ + 1]
                role = np.full(band.segments, INDEXED if number == own else 0, np.int8)
                role[looks] |= LOOKS
                found, role = found[role > 0], role[role > 0]
            keys.append(found)
            roles.append(role)
        if not keys:
            return np.empty(0, np.uint64), np.empty(0, np.int8)
        return np.concatenate(keys), np.concatenate(roles)


def sketch(grams: np.ndarray) -> bytes:
    """One bit for each hash value: whether an odd number of n-grams has it.

    Sets differ in at least as many n-grams as their sketches do in bits.
    """
    n_bits = max(64, 1 << max(len(grams) - 1, 0).bit_length())
    odd = np.bincount((grams % np.uint64(n_bits)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sketches(raw: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, folded to the shortest one's length."""
    width = min(map(len, raw)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(r, np.uint64).reshape(-1, width), axis=0) for r in raw])


def search(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links of a spanning forest. ``linked(i, others)`` tells which of the others link to i."""
    left, links = np.arange(n), []
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            hit = linked(at, left)
            reached, left = left[hit], left[~hit]
            links.extend((at, int(j)) for j in reached)
            waiting.extend(map(int, reached))
    return links


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys, from batches sorted by them, one table at a time; single rows are left out."""
    open_: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        bounds = [0, *changes.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:], strict=False):
            key = tuple(c[start] for c in columns)
            if key != last and open_:
                if sum(b.num_rows for b in open_) > 1:
                    yield pa.Table.from_batches(open_)
                open_ = []
            if end - start > 1 or end == batch.num_rows or start == 0:
                open_.append(batch.slice(start, end - start))
            last = key
    if sum(b.num_rows for b in open_) > 1:
        yield pa.Table.from_batches(open_)


def _described(n: int, plan: Plan) -> Callable:
    """Size, digest, sketch and index keys of each text's set; a key's two lowest bits hold its role."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, seen = Shingler(n), set()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingle(text.as_py()) for text in part.column("text")]
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                keys = []
                for grams, digest in zip(sets, digests, strict=True):
                    if len(grams) and digest not in seen:  # of equal sets in a task one is enough
                        seen.add(digest)
                        key, role = plan.keys(grams)
                        keys.append((key & ~np.uint64(3) | role.astype(np.uint64)).view(np.int64))
                    else:
                        keys.append(None)
                columns = [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([sketch(s) for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "sketch", "keys"])

    return describe


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the keys under which a document that looks meets another one."""
    held: list[np.ndarray] = []

    def kept(rows: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
        key = rows[0]
        starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
        end = len(key) if last else int(starts[-1])  # the last key may go on in the next batch
        counts = np.diff(np.append(starts, len(key)))
        looks = np.add.reduceat((rows[2] & LOOKS) > 0, starts, dtype=np.int64)
        keep = np.repeat((counts > 1) & (looks > 0), counts)[:end]
        return np.vstack([rows[:, :end][:, keep], np.repeat(counts, counts)[:end][keep]]), rows[:, end:]

    for batch in batches:
        rows = np.vstack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        rows = np.hstack([*held, rows]) if held else rows
        if rows.shape[1]:
            out, rest = kept(rows, last=False)
            held = [rest]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["key", "doc_id", "role", "n_rows"])
    if held and held[0].shape[1]:
        out, _ = kept(held[0], last=True)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["key", "doc_id", "role", "n_rows"])


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _alike(plan: Plan) -> Callable:
    """Link documents under one key whose sketches allow a true link."""
    rate = (100 - plan.percent) / (100 + plan.percent)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for rows in _runs(batches, ["key", "part"]):
            ids, sizes = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
            looks = (rows["role"].to_numpy() & LOOKS) > 0
            bits = _sketches(rows["sketch"].to_pylist())

            def linked(i: int, others: np.ndarray, bits=bits, sizes=sizes, looks=looks) -> np.ndarray:
                differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
                return (differ <= (sizes[others] + sizes[i]) * rate + 1e-6) & (looks[others] | looks[i])

            found.update((min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in search(len(ids), linked))
            if len(found) > 100_000:
                yield _edges(list(found))
                found.clear()
        yield _edges(list(found))

    return compare


def _verified(n: int, plan: Plan) -> Callable:
    """Link documents of one family whose full sets are similar enough."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(n)
        for rows in _runs(batches, ["family", "part"]):
            ids = rows["doc_id"].to_numpy()
            sets = [shingle(text.as_py()) for text in rows["text"]]
            sizes = np.array([len(s) for s in sets])
            ends = np.cumsum(sizes)
            values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(values), bool)

            def linked(i: int, others: np.ndarray, sizes=sizes, ends=ends, numbers=numbers, marked=marked) -> np.ndarray:
                own = numbers[ends[i] - sizes[i] : ends[i]]
                marked[own] = True
                common = np.array([np.count_nonzero(marked[numbers[ends[j] - sizes[j] : ends[j]]]) for j in others])
                marked[own] = False
                return 100 * common >= plan.percent * (sizes[others] + sizes[i] - common)

            links = search(len(ids), linked)
            yield _edges([(int(ids[i]), int(ids[j])) for i, j in links])

    return verify


def _in_parts(df: DataFrame, key: str, n_blocks: str) -> DataFrame:
    """Deal the rows of a key into blocks and send each block to its pairs with all others.

    Every two rows of a key meet in some ``part``, which holds two blocks at
    most; a key with one block has one part.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.col(n_blocks))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col(n_blocks) - 2, F.lit(0))))
    rows = df.withColumn("block", block).withColumn("other", other)
    # With two blocks or more, a block skips itself: it is whole in each of its pairs.
    other = F.when(F.col(n_blocks) == 1, F.lit(0)).otherwise(F.col("other") + F.when(F.col("other") >= F.col("block"), 1).otherwise(0))
    part = F.least("block", other) * F.col(n_blocks) + F.greatest("block", other)
    return rows.withColumn("part", part.cast("long")).drop("block", "other", n_blocks).repartition(key, "part").sortWithinPartitions(key, "part")


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, rows_per_block: int = 4_000, shingles_per_block: int = 4_000_000
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents link when the Jaccard similarity of their sets of word n-grams
    is at least ``percent`` / 100; ``component_id`` is the smallest id that
    links reach. Words are split at ASCII white space with A-Z lower-cased; a
    text of fewer than ``words`` words is one n-gram. Texts without words,
    null ones among them, have no n-grams and link with nothing. ``docs``
    needs ``doc_id`` (an integer) and ``text``; rows with a null id keep a
    null component, and repeated rows are returned as they come.
    """
    plan = Plan(percent)
    docs = texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")))
    schema = "doc_id long, n_shingles long, digest binary, sketch binary, keys array<long>"
    info = written(docs.mapInArrow(_described(words, plan), schema), "document-sets")
    first = info.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = info.where("n_shingles > 0").join(first, "digest")

    keys = info.where("doc_id is not null").select(F.explode("keys").alias("key"), "doc_id")
    keys = keys.select(F.shiftright("key", 2).alias("key"), "doc_id", F.col("key").bitwiseAND(3).cast("byte").alias("role"))
    keys = keys.repartition("key").sortWithinPartitions("key")
    shared = written(keys.mapInArrow(_shared, "key long, doc_id long, role long, n_rows long"), "shared-segments")
    # Equal sets from different tasks are one document from here on.
    known = firsts.dropDuplicates(["doc_id"])
    shared = shared.join(known.select("doc_id", "first_id"), "doc_id").groupBy("key", F.col("first_id").alias("doc_id"))
    shared = shared.agg(F.max("role").alias("role"), F.max(F.ceil(F.col("n_rows") / rows_per_block)).alias("n_blocks"))
    shared = written(shared, "shared-keys")
    # Close copies share many keys; of keys with the same documents one is enough.
    same = shared.groupBy("key").agg(F.bit_xor(F.xxhash64("doc_id", "role")).alias("members"))
    shared = shared.join(same.groupBy("members").agg(F.min("key").alias("key")), "key", "left_semi")
    shared = shared.join(known.where("doc_id = first_id").select("doc_id", "n_shingles", "sketch"), "doc_id")
    alike = _in_parts(shared, "key", "n_blocks").mapInArrow(_alike(plan), "a long, b long")

    families = connected_components(alike).withColumnsRenamed({"node": "doc_id", "component": "family"})
    sizes = info.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    blocks = F.ceil(F.sum("n_shingles") / shingles_per_block).alias("n_blocks")
    families = families.join(families.join(sizes, "doc_id").groupBy("family").agg(blocks), "family")
    families = written(families, "document-families")
    links = _in_parts(docs.join(families, "doc_id"), "family", "n_blocks").mapInArrow(_verified(words, plan), "a long, b long")

    found = connected_components(links).withColumnRenamed("node", "first_id")
    reached = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return info.join(first, "digest", "left").join(found, "first_id", "left").select("doc_id", "n_shingles", reached.alias("component_id"))
