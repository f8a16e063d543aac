"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import pathlib
import random

import pytest

from cargopulse.session import shared_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_acts_on_what_the_one_before_kept(spark, odd_docs, tokenizer_dir, tmp_path):
    random.seed(3)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]
    rows = []
    for i in range(120):
        text = " ".join(random.choices(words, k=150))
        rows += [(100 + 3 * i, text + " end", f"s{i % 3}"), (101 + 3 * i, text + " stop a@mail.example", f"s{i % 3}"), (102 + 3 * i, "junk $$$ " * 40, None)]
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    odd = odd_docs.selectExpr("doc_id", "text", "null lang", "source", "length(text) n_chars").where("doc_id != 7")
    docs.unionByName(odd).write.parquet(str(tmp_path / "documents.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns
        kept.append(docs)
    good = {100 + 3 * i for i in range(120)}
    assert {r["doc_id"] for r in kept[0].collect()} == good | {i + 1 for i in good}
    assert {r["doc_id"] for r in kept[1].collect()} == good
    assert kept[2].where("text like '%@%'").count() == 0
    assert {r["doc_id"] for r in kept[3].collect()} <= good

    def folders():
        return len(list(pathlib.Path(shared_dir(spark).removeprefix("file:"), "cargopulse").iterdir()))

    before = folders()
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert folders() == before + 1  # only the result stays
    assert tokens.count() == kept[3].count()
    assert tokens.where("n_tokens = size(ids) and n_tokens > 100").count() == tokens.count()


def test_null_and_repeated_ids(spark, tmp_path):
    random.seed(4)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]
    one, two, three = (" ".join(random.choices(words, k=60)) for _ in range(3))
    rows = [(None, one), (None, two), (7, two), (5, three), (5, three), (5, one + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(5, one + " end"), (7, two), (5, three)])
    other_order = docs.orderBy("text").coalesce(1)
    mixed = [sorted(map(str, corpus_pipeline.mix_sources(spark, d, str(tmp_path)).collect())) for d in (docs, other_order)]
    assert mixed[0] == mixed[1]
    no_ids = docs.withColumn("doc_id", docs["doc_id"] * None)
    assert corpus_pipeline.keep_one_of_near_copies(spark, no_ids, str(tmp_path)).count() == 3
    assert corpus_pipeline.mix_sources(spark, no_ids, str(tmp_path)).count() > 0
