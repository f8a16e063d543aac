"""Count tokens once for each distinct text and tokenizer version.

Counts are kept in a table under the digest of the text and the digest of
the tokenizer file. A run looks its texts up there, encodes only one copy of
each text that is missing, and appends the new counts for later runs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import LONE_SPACE, forget, texts, written
from cargopulse.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


class TokenCounter:
    """Token counts as the ``tokenizers`` library gives them for a tokenizer file.

    Special strings inside a text are read as the library does by default; no
    special tokens are added and nothing is cut off or padded. Byte-level
    tokenizers never join what a lone space parts, so words are encoded once
    and their counts added up. Other tokenizers encode each text whole.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in parts.get("added_tokens", []))
        )
        self.known: dict[str, int] = {}

    def _encoded(self, pieces: list[str]) -> list[int]:
        counts: list[int] = []
        for start in range(0, len(pieces), 1000):  # encodings are far larger than their texts
            encodings = self.tokenizer.encode_batch_fast(pieces[start : start + 1000], add_special_tokens=False)
            counts.extend(map(len, encodings))
        return counts

    def counts(self, batch: list[str]) -> list[int]:
        if not self.by_word:
            return self._encoded(batch)
        split = [LONE_SPACE.split(text) for text in batch]
        heads = self._encoded([words[0] for words in split])
        new = list(set().union(*(set(words[1:]).difference(self.known) for words in split)))
        self.known.update(zip(new, self._encoded([f" {word}" for word in new]), strict=True))
        known = self.known.__getitem__
        counts = [head + sum(map(known, words[1:])) for head, words in zip(heads, split, strict=True)]
        forget(self.known, new)
        return counts


def _counting(definition) -> object:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                counts = counter.counts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` for every row.

    ``cache_dir`` holds the counts of earlier runs and receives the new ones;
    without it the run starts an own cache in the session's shared folder. A
    null text counts as empty; repeated rows each get their row. ``docs``
    needs ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    version = hashlib.sha256(definition).hexdigest()
    cache_dir = cache_dir or new_work_dir(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    digested = texts(docs).withColumn("digest", F.sha2("text", 256))
    keyed = written(digested.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(cached, "digest", "left_anti")
    # Documents are dealt out by id and digest, so the copies of a text do not meet in one task.
    same = (digested["digest"] == missing["digest"]) & digested["doc_id"].eqNullSafe(missing["first_id"])
    to_encode = digested.join(missing.hint("shuffle_hash"), same, "left_semi").select("digest", "text")
    counted = to_encode.mapInArrow(_counting(spark.sparkContext.broadcast(definition)), "digest string, n_tokens long")
    counted = counted.dropDuplicates(["digest"])  # repeated rows share an id
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
