"""Token counts and BPE ids against the libraries themselves."""

from __future__ import annotations

import hashlib
import random
import struct

from cargopulse.llm import byte_bpe, token_counts


def _ranks(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as file:
        return byte_bpe.read_ranks(file.read())


def _text(row):
    return row["text"] or ""


def test_counts_equal_the_library(odd_docs, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        expected = sorted(
            (r["doc_id"], len(_text(r).encode()), n := len(tokenizer.encode(_text(r), add_special_tokens=False).ids), n > 512)
            for r in odd_docs.collect()
        )
        found = token_counts.count_tokens(odd_docs, f"{tokenizer_dir}/{name}", str(tmp_path / "cache"))
        assert sorted(map(tuple, found.collect())) == expected


def test_second_run_encodes_nothing_anew(spark, odd_docs, tokenizer_dir, tmp_path):
    path, cache = f"{tokenizer_dir}/byte_bpe_50k.json", str(tmp_path / "cache")
    first = sorted(map(tuple, token_counts.count_tokens(odd_docs, path, cache).collect()))
    stored = spark.read.parquet(cache).count()
    assert stored == odd_docs.select("text").na.fill("").distinct().count()
    assert sorted(map(tuple, token_counts.count_tokens(odd_docs, path, cache).collect())) == first
    assert spark.read.parquet(cache).count() == stored


def test_no_documents(no_docs, tokenizer_dir):
    assert token_counts.count_tokens(no_docs, f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
    assert byte_bpe.encode_texts(no_docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").count() == 0


def test_ids_equal_the_library_and_decode_to_the_text(odd_docs, tokenizer_dir):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=_ranks(tokenizer_dir), special_tokens={})
    found = byte_bpe.encode_texts(odd_docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").collect()
    by_id = {r["doc_id"]: r for r in odd_docs.collect()}
    assert len(found) == odd_docs.count()
    for row in found:
        text = _text(by_id[row["doc_id"]])
        ids = library.encode_ordinary(text)
        assert row["ids"] == ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def _one_by_one(word, ranks):
    parts = [word[i : i + 1] for i in range(len(word))]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_merge_replay_on_made_up_ranks():
    """Random ranks, also such where a merge makes a pair of a lower rank."""

    random.seed(5)
    for _ in range(300):
        tokens = {bytes([c]) for c in b"abc"} | {bytes(random.choices(b"abc", k=random.randint(2, 5))) for _ in range(25)}
        order = random.sample(sorted(tokens), len(tokens))
        ranks = {token: rank for rank, token in enumerate(order)}
        words = [bytes(random.choices(b"abc", k=random.randint(0, 14))) for _ in range(20)]
        packed = byte_bpe.replay_merges(words, byte_bpe.Merges(ranks))
        assert [[*struct.unpack(f"<{len(p) // 4}I", p)] for p in packed] == [_one_by_one(word, ranks) for word in words]


def test_merge_replay_where_merges_only_build_on_lower_ranks():
    """Made-up ranks as training gives them, and words of few letters with many pairs in a row."""
    random.seed(6)
    for _ in range(200):
        tokens = [b"a", b"b", b"c"]
        while len(tokens) < 20:
            if (merged := random.choice(tokens) + random.choice(tokens)) not in tokens:
                tokens.append(merged)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = byte_bpe.Merges(ranks)
        words = [bytes(random.choices(b"aaabc", k=random.randint(0, 30))) for _ in range(20)]
        packed = byte_bpe.replay_merges(words, merges)
        assert [[*struct.unpack(f"<{len(p) // 4}I", p)] for p in packed] == [_one_by_one(word, ranks) for word in words]


def test_texts_of_known_words_only():
    coder = byte_bpe.ByteBpe({bytes([i]): i for i in range(256)} | {b"ab": 256})
    for batch in (["ab c ab"], ["ab c ab"], ["ab"], [""], []):
        assert [coder.decode(ids) for ids in coder.encode(batch)] == [text.encode() for text in batch]
