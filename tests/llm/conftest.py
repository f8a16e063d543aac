"""Small document tables with the odd rows every operator must handle."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, repeated, very long, and many scripts."""
    words = "the quick brown fox jumps over a lazy dog while seven wizards mix jugs of liquid".split()
    long_text = " ".join(words[i * i % len(words)] + ("." if i % 9 == 0 else "") for i in range(30_000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (6, "a  b\n\n c\x1fd\u00a0e  "), (7, long_text),
        (8, "Grüße, naïve café — 你好 мир 😀😀 don't it's 1234567 $$$ \r\n end "), (9, "x" * 50_000),
        (10, "aaaaaaaaaaaaaaaaaaaaaaa bbbbbbb\n\n\n   indented"), (11, "a <|endoftext|> b<|endoftext|>"), (12, "\x00\x01\x7f\ufffd\u2028z"),
    ]
    docs = [(i, text, None if i % 4 == 0 else f"s{i % 3}", 9, "clash", i) for i, text in rows] + [(4, "one", None, 9, "clash", 4)]
    return spark.createDataFrame(docs, "doc_id long, text string, source string, size int, digest string, n_tokens int").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
