"""Corpus jobs over a data folder: each applies one operator to a whole table.

Every job takes ``(spark, data_dir)`` and reads ``documents.parquet`` or
another corpus table below ``data_dir``. Jobs that tokenize find the vocabulary
files in the folder ``tokenizer_dir``, by default the one named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargopulse.llm import byte_bpe, credential_grammar, embedding_whitening, jaccard_join, license_scan, mixture, personal_data, quality_ledger, token_counts, toxicity, url_filter
from cargopulse.llm.common import table, texts, word_count

#: Allow and block rules for page urls: action, then host and path prefix.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Weights of the sources of a mixture, in code-point order and repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def _vocabulary(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, counted by kind and as a digest."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    listed = F.concat_ws(",", *(F.when(F.size(c) > 0, _listed(F.col(c))) for c in ("base", "terms")))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), listed.alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    rules = spark.createDataFrame(URL_RULES, "action string, rule string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir, "byte_bpe_50k.json"), limit=512)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, counted by kind and as a digest."""
    found = credential_grammar.find_secrets(table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s["kind"] != "format")
    kind_order = F.array(*(F.lit(k) for k in credential_grammar.KINDS))
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], F.array_position(kind_order, s["kind"]).alias("n"), s["end"], s["kind"])))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(in_order).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and texts in all documents, with their coverage and place."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    ranks = _vocabulary(tokenizer_dir, "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(table(spark, data_dir, "documents"), ranks, keep_ids=False).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the default policy keeps it."""
    ledger = quality_ledger.quality_ledger(table(spark, data_dir, "documents"))
    return ledger.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality_ledger.BASE.keeps()).alias("base_failed"),
        quality_ledger.DEFAULT.keeps().alias("kept"),
        "fail_bits",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by shared 4-word shingles, 85 % of them or more."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"), words=4, percent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that the sources meet their weights."""
    docs = texts(table(spark, data_dir, "documents"), "source")
    sized = docs.select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    mixed = mixture.mix_sources(sized, SOURCE_WEIGHTS, share=1.5, max_repeats=2)
    name = F.coalesce(F.col("sources")[0], F.lit(""))
    return mixed.select(
        "doc_id", "size", F.col("source_sizes")[name].cast("long").alias("source_size"), F.col("targets")[name].alias("target"), "taken"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest components, each scaled to variance 1.

    ``deviation`` is null where it does not fit a long.
    """
    vectors = table(spark, data_dir, "embeddings")
    model = embedding_whitening.fit_whitening(vectors)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    rows = embedding_whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).cast("double").alias("explained"),
        F.lit(embedding_whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning, to measure it."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
