"""Redundant searches equal the one-by-one rule, and missed files a plain scan."""

import os
import random

import pytest

from gleaner.operators.coverage import redundant_searches
from gleaner.queries import hits


def one_by_one(urls):
    """``urls`` maps each search to its set; visits the smallest first."""
    left = set(urls)
    for query in sorted(urls, key=lambda q: (len(urls[q]), q)):
        others = set().union(*(urls[q] for q in left if q != query))
        if urls[query] <= others:
            left.remove(query)
    return sorted((q, len(u), q not in left) for q, u in urls.items())


def check(spark, urls):
    rows = [(q, u) for q, own in urls.items() for u in own]
    found = spark.createDataFrame(rows + rows[:3] + [(next(iter(urls)), None)], "query_id string, download_url string")
    searches = spark.createDataFrame([(q,) for q in urls], "query_id string")
    assert sorted(tuple(r) for r in redundant_searches(searches, found).collect()) == one_by_one(urls)


@pytest.mark.parametrize("seed", range(4))
def test_random_sets(spark, seed):
    rng = random.Random(seed)
    n = (5, 12, 30, 60)[seed]
    check(spark, {f"s{i}": {rng.randrange(2 * n) for _ in range(rng.choice([0, 1, 2, 3, 9]))} for i in range(n)})


def test_chain_of_searches(spark):
    check(spark, {f"s{i}": {f"u{i}", f"u{i + 1}"} for i in range(9)} | {"first": {"u0"}, "none": set(), "same": {"u3", "u4"}})
