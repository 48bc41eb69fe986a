import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleaner.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank string, part string"


def features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    s_all, t_all = s.total(), t.total()
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        words, buckets = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    n = percent * len(able) // 100
    return sorted((*map(str, r[:4]), str(k)) for k, r in enumerate(able[:n], 1)), Counter(tuple(r[:4]) for r in rows)


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_draw_equals_plain_python(spark, monkeypatch, percent):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rng = random.Random(percent)
    vocab = ["The", "of", "Über", "x-y", "a1", "水的沸点", "\x85z", "#"] + [f"w{i}" for i in range(90)]
    text = lambda n: "".join(rng.choice(vocab) + rng.choice(" \n,") for _ in range(n))
    docs = [(i, text(rng.randint(0, 70))) for i in range(300)] + [(None, text(50)), (None, text(30)), (900, None), (901, ""), (902, "word " * 400_000)]
    docs += docs[:30] + [docs[7]] * 40
    target = [text(40) for _ in range(5)] + [None, "w1 w2 w3 " * 9]
    table = spark.createDataFrame([(*d, "x", "x", "x") for d in docs], SCHEMA).repartition(5)
    found = resampling.resampled(table, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    drawn, rows = expected(docs, target, percent)
    assert Counter(tuple(r[:4]) for r in found) == rows
    assert sorted(tuple(map(str, r)) for r in found if r.rank) == drawn


def test_pieces_of_a_long_text_join_up(monkeypatch):
    text = "one two  three, four\nfive six seven a b c d e f g"
    whole = sorted(features(text)[1])
    for size in (1, 2, 5, 17, 1000):
        monkeypatch.setattr(resampling, "_PIECE", size)
        parts = list(resampling.ngram_buckets(text))
        assert sorted(b for _, p in parts for b in p.tolist()) == whole and sum(n for n, _ in parts) == 14


def test_kth_key_and_empty_tables(spark):
    rows = spark.range(2000).select((F.col("id") % 37).alias("a"), (F.col("id") % 3).alias("b"))
    keys = sorted((i % 37, i % 3) for i in range(2000))
    for k in (1, 2, 999, 2000):
        assert resampling.kth_key(rows, F.struct("a", "b"), k) == keys[k - 1]
    with pytest.raises(ValueError):
        resampling.kth_key(rows, F.struct("a", "b"), 2001)
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resampled(none, none).count() == 0
    few = resampling.resampled(spark.createDataFrame([(1, "a " * 30, "", "", "")], SCHEMA), none).collect()
    assert [(r.doc_id, r["rank"]) for r in few] == [(1, None)]
