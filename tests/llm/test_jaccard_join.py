"""Similar documents against all pairs, on made-up families of near copies."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from cargopulse.llm import jaccard_join as j


def _slow(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets.items())


def _families(seed, n_families=12, copies=25):
    random.seed(seed)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal Fen gor hin jup kal É".split()]
    common = random.choices(words, k=12)
    texts = []
    for _ in range(n_families):
        base = random.choices(words, k=random.choice([3, 8, 12, 20, 45, 90, 300, 800])) + common
        for _ in range(copies):
            text = list(base)
            for _ in range(random.randint(0, max(1, len(base) // 25))):
                text[random.randrange(len(text))] = random.choice(words)
            texts.append(" ".join(text[random.choice([0, 0, 1]) :]))
    random.shuffle(texts)
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("n", "percent", "options"), [(4, 85, {}), (5, 80, {"rows_per_block": 5, "shingles_per_block": 900}), (1, 60, {})])
def test_components_equal_all_pairs(spark, n, percent, options):
    rows = _families(n)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert sorted(map(tuple, j.similar_documents(docs, n, percent, **options).collect())) == _slow(rows, n, percent)


def test_odd_documents(odd_docs, no_docs):
    rows = sorted(map(tuple, j.similar_documents(odd_docs, 4, 85).collect()))
    expected = _slow([(r["doc_id"], r["text"]) for r in odd_docs.collect()], 4, 85)
    assert sorted(set(rows)) == expected and len(rows) == odd_docs.count()
    assert j.similar_documents(no_docs).count() == 0


def test_linked_sets_always_share_a_key():
    """Sets as different as the similarity allows, of every size."""
    random.seed(1)
    for percent, size in itertools.product((60, 80, 85, 95), (*range(1, 60), 150, 700)):
        plan = j.Plan(percent)
        for _ in range(4):
            other = random.randint(-(-size * percent // 100), size)
            common = -(-percent * (size + other) // (100 + percent))
            if common > other:
                continue
            values = np.array(random.sample(range(1 << 60), size + other - common), np.uint64)
            a, b = np.sort(values[:size]), np.sort(np.concatenate([values[:common], values[size:]]))
            (keys_a, role_a), (keys_b, role_b) = plan.keys(a), plan.keys(b)
            met = {k for k, r in zip(keys_a.tolist(), role_a, strict=True) if r & j.INDEXED} & {
                k for k, r in zip(keys_b.tolist(), role_b, strict=True) if r & j.LOOKS
            }
            assert met or size == other == common
            assert np.bitwise_count(np.bitwise_xor(*j._sketches([j.sketch(a), j.sketch(b)]))).sum() <= size + other - 2 * common
