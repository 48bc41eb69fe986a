"""Draw the documents that look most like a target collection.

Importance resampling with hashed word n-grams: every n-gram falls into one of
a fixed number of buckets; a bucket is worth the log of how much more often the
target uses it than the corpus does, and a document weighs the sum over its
n-grams.  Gumbel noise that depends on the document alone is added, so taking
the highest scores draws documents without replacement in proportion to the
exponent of their weights.

How many are drawn depends on the corpus, and the lowest drawn score has to be
found among all documents.  A distributed quickselect does that without sorting
them: a few random documents serve as pivots, one pass counts the rows ahead of,
equal to and behind each, and the search goes on between the two pivots that
enclose the wanted place.  Only the documents drawn are sorted and ranked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleaner.sources.storage import new_run_folder, write_stage

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Random documents that divide the open range in each round of the search.
PIVOTS = 15
_PIECE = 1 << 20
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def ngram_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Words and n-gram buckets of a text, piece by piece, so that long texts need little memory.

    The n-grams are all runs of one to three words, joined by a space.
    """
    data, at, last = (text or "").encode().translate(_WORDS), 0, []
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        new = data[at:end].split()
        words, at = last + new, end
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        # N-grams that end in an earlier piece were counted there.
        fresh = one[len(last) :] + two[max(len(last) - 1, 0) :] + three
        yield len(new), np.array(fresh, np.int64) % BUCKETS
        last = words[-2:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often the n-grams of all ``texts`` fall into each bucket.

    Every task adds up its own texts, so the driver gets one row for each bucket.
    """

    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, buckets in ngram_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the buckets' shares in target and corpus, add-one smoothed, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * s_all / ((s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int = 42) -> int:
    """Gumbel noise in thousandths, from a hash of the seed and the document's id (null: no digits)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def run(batches):
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, batch.column("text")):
                n_words = n_features = weight = 0
                for words, buckets in ngram_buckets(text.as_py()):
                    n_words, n_features, weight = n_words + words, n_features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((n_words, n_features, weight, weight + noise(doc_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def _literal(value: tuple, kind: StructType) -> Column:
    return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(kind.fields, value)))


def kth_key(rows: DataFrame, key: Column, k: int):
    """The ``k``-th smallest ``key`` (a struct without nulls) of ``rows``, counted from 1, repeats included.

    Each round takes a bounded number of random rows as pivots and counts all
    rows of the open range by their place among them, so the driver holds a
    few keys and counts whatever the table's size.
    """
    keys, low, high, turn = rows.select(key.alias("key")), None, None, 0
    literal = lambda value: _literal(value, keys.schema["key"].dataType)
    while True:
        turn += 1
        open_ = keys
        if low is not None:
            open_ = open_.where(F.col("key") > literal(low))
        if high is not None:
            open_ = open_.where(F.col("key") < literal(high))
        drawn = open_.orderBy(F.rand(turn)).limit(PIVOTS).collect()
        pivots = sorted({tuple(r.key) for r in drawn})
        if not pivots:
            raise ValueError("there are fewer rows than the place asked for")
        listed = F.array(*map(literal, pivots))
        # Even places are between pivots, odd ones are the pivots themselves.
        passed = F.aggregate(listed, F.lit(0), lambda n, p: n + (p < F.col("key")).cast("int") + (p <= F.col("key")).cast("int"))
        counts = dict(open_.groupBy(passed.alias("place")).count().collect())
        for place in range(2 * len(pivots) + 1):
            n = counts.get(place, 0)
            if k <= n:
                break
            k -= n
        else:
            raise ValueError("there are fewer rows than the place asked for")
        if place % 2:
            return pivots[place // 2]
        low = pivots[place // 2 - 1] if place else low
        high = pivots[place // 2] if place < 2 * len(pivots) else high


def ranked(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with their number in ``order`` as ``rank``, from 1; sorted in ranges, never in one task."""
    ranges = write_stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{folder}/ranges")
    before = ranges.groupBy("part").agg(F.count("*").alias("n")).selectExpr("part", "sum(n) over (order by part) - n as before")
    inside = ranges.withColumn("inside", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
    return inside.join(before, "part").withColumn("rank", F.col("before") + F.col("inside")).drop("part", "before", "inside")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``percent`` of the documents with ``LEAST_WORDS`` words or more are drawn:
    those with the highest scores, ties to the smaller doc_id (a null one comes
    last).  ``rank`` is their place, null for all others.  Of repeated rows at
    the last place, as many are drawn as fit.  A null text has no words; other
    columns are not read.  An empty corpus gives no rows; without a target,
    n-grams that are rare in the corpus count most.
    """
    folder = new_run_folder(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
    rows = write_stage(scored(docs, gains, seed), f"{folder}/scores")
    long_enough = F.col("n_words") >= LEAST_WORDS
    wanted = percent * rows.where(long_enough).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select(*result, undrawn)
    last = kth_key(rows.where(long_enough), key, wanted)
    reached = long_enough & (key <= _literal(last, rows.select(key.alias("key")).schema["key"].dataType))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    winners = ranked(rows.where(reached), order, folder)
    return winners.select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).union(rows.where(~reached).select(*result, undrawn))
