"""Url verdicts against a plain look-up of every rule, and exact cascades."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cargopulse.llm import url_filter
from cargopulse.llm.jobs import URL_RULES

URLS = [
    None, "", "no scheme", "http://", "https://Example.COM", "https://example.com/", "https://example.com/en/1?x=/en/", "ftp://www.example.com/en/",
    "http://a.www.example.com/en/2#top", "http://notexample.com/en/", "http://x.net/fr/3", "http://x.net/fr", "http://x.net/FR/", "http://net/es/",
    "http://net?/es/", "https://example.com:80/en/", "x://y.com/a://b.net/fr/", "http://example.com/en/\nnext", "http://..com/",
]


def _verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for action, rule in rules:
        own_host, own_path = rule.split("/", 1)
        if (host == own_host or host.endswith("." + own_host)) and path.startswith("/" + own_path):
            fits.append((len(rule), len(own_host), rule, action))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string")
    found = {tuple(r) for r in url_filter.judge_urls(pages, spark.createDataFrame(URL_RULES, "action string, rule string")).collect()}
    assert found == {(i, *_verdict(u, URL_RULES)) for i, u in enumerate(URLS + URLS)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "action string, rule string")
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert [r["verdict"] for r in url_filter.judge_urls(pages, rules.where("false"), "block").collect()] == ["block"]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key")).checkpoint()
    listed = universe.where(F.xxhash64("key") % 5 == 0)
    cascade = url_filter.build_cascade(listed, universe, bits_per_key=2, n_hashes=2)
    assert len(cascade.levels) > 3
    wrong = universe.where(cascade.contains(F.col("key")) != (F.xxhash64("key") % 5 == 0))
    assert wrong.count() == 0


def test_too_long_a_list_is_refused(spark):
    keys = spark.range(2_000).select(F.col("id").cast("string").alias("key"))
    with pytest.raises(ValueError, match="max_bytes"):
        url_filter.build_cascade(keys, keys, max_bytes=64)
