import random

import numpy as np
import pyarrow as pa
import pytest

from gleaner.llm import jaccard_join
from gleaner.llm.words import hashed_words, shingle_sets


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), low[group[i]]) for i in range(len(rows)))


def corpus(seed, n=120):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(50))
    base = [rng.choice(words) for _ in range(90)]
    texts = [None, "", " \n\t", "One two", "one TWO", "one", "x" * 5000]
    for k in range(n):
        kind = k % 4
        if kind == 0:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))))
        elif kind == 1:
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        elif kind == 2:
            texts.append(passage + " " + " ".join(rng.choice(words) for _ in range(rng.randint(0, 20))))
        else:
            texts.append(rng.choice(texts[-8:]))
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("block", [256, 16])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = corpus(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = jaccard_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (1, "A b c d e f", "y"), (4, None, "z"), (5, "other words here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r[0]) == [rows[1], rows[3], rows[4]]


def test_an_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_links_equals_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = []
    for _ in range(60):
        own = base.copy()
        k = rng.integers(0, 14)
        own[rng.choice(60, k, replace=False)] = rng.integers(0, 2**63, k, dtype=np.uint64)
        sets.append(np.unique(own))
    links = jaccard_join.search_links(sets, list(range(60)))
    assert all(jaccard_join.linked(len(sets[i]), len(sets[j]), len(np.intersect1d(sets[i], sets[j]))) for i, j in links)

    def groups(pairs):
        g = list(range(60))
        for i, j in pairs:
            a, b = g[i], g[j]
            g = [min(a, b) if x in (a, b) else x for x in g]
        return g

    every = [(i, j) for i in range(60) for j in range(i) if jaccard_join.linked(len(sets[i]), len(sets[j]), len(np.intersect1d(sets[i], sets[j])))]
    assert groups(links) == groups(every)


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    from gleaner.llm import words

    texts = pa.array(["Ab cd\x0bé", None, "cd  AB", "é", "x" * 100 + " ab"])
    whole, bounds = hashed_words(texts)
    assert bounds.tolist() == [0, 3, 3, 5, 6, 8]
    assert whole[0] == whole[4] == whole[7] and whole[1] == whole[3] and whole[2] == whole[5]
    monkeypatch.setattr(words, "PIECE", 7)
    assert (hashed_words(texts)[0] == whole).all()
    assert [len(s) for s in shingle_sets(texts)] == [1, 0, 1, 1, 1]


def test_sets_alike_but_not_enough_are_not_searched(monkeypatch):
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 160, dtype=np.uint64)
    sets = [np.sort(rng.choice(pool, 110, replace=False)) for _ in range(200)]
    merged, merge = [], jaccard_join.heapq.merge
    monkeypatch.setattr(jaccard_join.heapq, "merge", lambda *lists: merged.append(1) or merge(*lists))
    assert jaccard_join.search_links(sets, list(range(200))) == [] and not merged
    assert jaccard_join.search_links([*sets, sets[7][:-1]], list(range(201))) == [(7, 200)] and len(merged) < 3
