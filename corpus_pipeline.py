"""Prepare a corpus for training: filter, drop near copies, sanitise, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last one returns their tokens.
``run`` writes every stage's result as Parquet and reads it for the next one.
``docs`` must be such a stored table, as rows are told apart by their place in
it. Every row counts as a document of its own, also with a null or repeated id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargopulse.llm import byte_bpe, jaccard_join, mixture, personal_data, quality_ledger
from cargopulse.llm.common import delete_table, passing_tables, table, word_count, written
from cargopulse.llm.jobs import SOURCE_WEIGHTS
from cargopulse.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    ledger = quality_ledger.quality_ledger(docs, carry=tuple(c for c in docs.columns if c != "doc_id"))
    return ledger.where(quality_ledger.DEFAULT.keeps()).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their 5-word shingles keep the one with the smallest id.

    Null ids come last; of rows with the smallest id one stays.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())  # a stored row keeps its number
    groups = jaccard_join.similar_documents(numbered.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in every text."""
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources meet their weights: left out, once or twice."""
    place = F.xxhash64(F.lit(0), "doc_id", "text")  # of the document's own, however it is stored
    size = word_count(F.coalesce("text", F.lit("")))
    sized = docs.select(F.struct("*").alias("doc"), F.array("source").alias("sources"), size.alias("size"), place.alias("place"))
    plan = mixture.plan_mixture(written(sized.drop("doc"), "mixture-sizes"), SOURCE_WEIGHTS, share=1.5, max_repeats=2)
    return mixture.take(sized, plan).select(F.explode(F.array_repeat("doc", F.col("copies").cast("int")))).select("col.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("personal data", remove_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what only led to the result is deleted on the way."""
    docs, path = table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        before, path = path, new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        with passing_tables(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
        if before:
            delete_table(spark, before)
    return docs
