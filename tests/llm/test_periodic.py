import hashlib
import random

import numpy as np
import pyarrow as pa

from gleaner.llm import periodic, queries


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        block = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += (block * 9)[: rng.randint(1, 9 * len(block))] if rng.random() < 0.7 else [rng.choice("abcd") for _ in range(rng.randint(1, 20))]
    return words


def test_runs_equal_those_of_every_period_at_every_place():
    rng = random.Random(1)
    for _ in range(1500):
        words = periodic_words(rng)
        codes = np.array([ord(w) - 97 for w in words], np.int64)
        assert periodic.find_runs(codes) == plain_runs(words), words


def test_wavelet_tree_equals_sorting():
    rng = np.random.default_rng(2)
    for n in (1, 2, 63, 64, 65, 500):
        values = rng.permutation(n)
        tree = periodic.WaveletTree(values)
        low = rng.integers(0, n, 300)
        high = rng.integers(low + 1, n + 1)
        k = rng.integers(0, high - low)
        assert tree.select(low, high, k).tolist() == [sorted(values[a:b])[i] for a, b, i in zip(low, high, k)]
        value = rng.integers(0, n, 300)
        assert tree.count_below(low, high, value).tolist() == [int((values[a:b] < v).sum()) for a, b, v in zip(low, high, value)]


def test_small_pieces_give_the_same(monkeypatch):
    rng = random.Random(6)
    texts = [None, *(" ".join(periodic_words(rng)) for _ in range(60))]
    batch = pa.record_batch({"doc_id": pa.array(range(61)), "text": pa.array(texts)})
    search = lambda: pa.Table.from_batches(periodic._search_all([batch])).to_pylist()
    whole = search()
    monkeypatch.setattr(periodic, "_TOGETHER", 50)
    monkeypatch.setattr(periodic, "_PIECE", 7)
    assert search() == whole


def test_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "é " * 7, "x\ty\x0b" * 30_000 + "z\x85 z"] + [rng.choice(" \n").join(periodic_words(rng)) for _ in range(80)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "b b b b b b", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int").repartition(3)
    found = queries.repetition_digests(docs).collect()
    assert len(found) == len(rows)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in found:
        words = [w for w in ("b b b b b b" if r.doc_id is None else texts[r.doc_id] or "").replace("\t", " ").replace("\x0b", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 60_000, 2)]
        drop = {i for s, n, q in runs for i in range(s + q, s + n)}
        top = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert tuple(r)[1:5] == (len(runs), *top) and r.exponent_milli == (runs and 1000 * top[1] // top[2] or None)
        assert r.runs_sha256 == digest("".join("%d,%d,%d\n" % x for x in runs))
        assert r.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in drop))
    assert queries.repetition_digests(docs.limit(0)).count() == 0
