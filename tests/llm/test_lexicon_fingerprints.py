"""Fingerprints: equal for equal texts, and closer the more two texts share."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cargopulse.llm import lexicon_fingerprints as f


def test_likeness_follows_the_share_of_common_words(spark):
    random.seed(4)
    words = [a + b + c for a in "bklmnprstv" for b in "aeiou" for c in "dfgklmnpr"]
    rows = []
    for i in range(200):
        base = random.choices(words, k=random.choice([20, 100, 900]))
        rows.append((i, "base", " ".join(base)))
        for share in (0, 50, 90, 100):
            kept = len(base) * share // 100
            rows.append((i, f"{share:03}", " ".join(base[:kept] + random.choices(words, k=len(base) - kept))))
    docs = spark.createDataFrame(rows, "doc_id long, version string, text string")
    lexicon = f.build_lexicon(docs, 0.001, 0.5)
    marks = f.fingerprint(docs, lexicon, ["doc_id", "version"]).checkpoint()
    base = marks.where("version = 'base'").select("doc_id", F.col("fingerprint").alias("own"))
    near = marks.join(base, "doc_id").where("version != 'base'").groupBy("version").agg(
        F.avg(f.likeness(F.col("own"), F.col("fingerprint"))).alias("near")
    )
    near = {r["version"]: r["near"] for r in near.collect()}
    assert near["100"] == 1.0
    assert near["100"] > near["090"] > near["050"] > near["000"]
    assert near["090"] > 0.4


def test_lexicon_keeps_to_the_band(spark):
    docs = spark.range(100).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("every"), F.concat(F.lit("ten"), F.col("id") % 10), F.concat(F.lit("one"), "id")).alias("text")
    )
    lexicon = f.build_lexicon(docs, 0.05, 0.5).collect()
    assert sorted(r["n_docs"] for r in lexicon) == [10] * 10
    assert all(0 <= r["subset"] < f.SUBSETS * f.LEVELS for r in lexicon)


def test_copies_leave_their_terms_in_the_lexicon(spark):
    # Made-up texts: two of them are a third of all rows each.
    random.seed(5)
    words = [a + b + c for a in "bklmnprstv" for b in "aeiou" for c in "dfgklmnpr"]
    single = [" ".join(random.choices(words, k=12)) for _ in range(200)]
    copied = [" ".join(random.sample(words, k=60)) for _ in range(2)]
    rows = list(enumerate(single + copied * 200))
    lexicon = f.build_lexicon(spark.createDataFrame(rows, "doc_id long, text string"), 0.0005, 0.2)
    edited = " ".join(copied[0].split()[:54] + single[0].split()[:6])
    versions = spark.createDataFrame(list(enumerate([*copied, edited])), "doc_id long, text string")
    one, other, near = (r["fingerprint"] for r in f.fingerprint(versions, lexicon, ["doc_id"]).orderBy("doc_id").collect())
    pairs = spark.createDataFrame([(one, other), (one, near)], "a string, b string")
    unlike, alike = (r[0] for r in pairs.coalesce(1).select(f.likeness(F.col("a"), F.col("b"))).collect())
    assert unlike < 0.3 < alike < 1


def test_texts_without_terms_in_the_lexicon(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "c b a a"), (3, "a b d"), (4, " ")], "doc_id long, text string")
    marks = f.fingerprint(docs, f.build_lexicon(docs.where("false")), ["doc_id"]).orderBy("doc_id").collect()
    one, same, other, empty = (r["fingerprint"] for r in marks)
    assert one == same != other and empty == "" != other
    pair = spark.createDataFrame([(one, other)], "a string, b string")
    assert pair.select(f.likeness(F.col("a"), F.col("b"))).first()[0] == 0


def test_odd_documents(odd_docs, no_docs):
    marks = f.fingerprint(odd_docs, f.build_lexicon(odd_docs, 0.0, 1.0), ["doc_id"]).collect()
    by_id = {r["doc_id"]: r["fingerprint"] for r in marks}
    assert sorted(by_id) == sorted({r["doc_id"] for r in odd_docs.collect()}) and len(marks) == len(by_id)
    assert by_id[1] == by_id[2] == by_id[3] == ""
    assert by_id[4] == by_id[5] != ""
    assert f.build_lexicon(no_docs).count() == 0
