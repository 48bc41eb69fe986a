"""Language identification with averaged subword embeddings.

Every run of three and of four bytes of the lower-cased text is hashed to an
embedding; their mean goes through a linear softmax.  Embeddings and softmax are
trained with stochastic gradient descent on a bounded sample of each language.
A temperature fitted on documents kept out of the training makes the scores
honest chances, and the same documents set the score below which a prediction is not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.words import utf8

BUCKETS = 1 << 16
#: Documents of each language that the model is trained on, about.
SAMPLE = 400
UNKNOWN = "und"
_ORDERS = (3, 4)
_PIECE = 1 << 21
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_TEXTS = 256


def subwords(data: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the ``order`` bytes from each position on (lower-cased)."""
    data = _LOWER[data]
    total = np.full(max(0, len(data) - order + 1), order, np.uint32)
    for k in range(order):
        total = total * np.uint32(16777619) ^ data[k : k + len(total)] * np.uint32(2654435761)
    return (total ^ total >> np.uint32(15)) * np.uint32(2246822519) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # for each bucket, its embedding's part of every language's logit
    temperature: float = 1.0
    least: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of every language for every text; whole texts, in pieces of bounded size."""
        data, offsets = utf8(texts)
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for start in range(0, len(data), _PIECE):
            piece = data[start : start + _PIECE + max(_ORDERS) - 1]
            for order in _ORDERS:
                at = subwords(piece, order)[:_PIECE]
                # Only runs inside a text count; the last byte of each is the line end added to it.
                a = np.clip(offsets[:-1] - start, 0, len(at))
                b = np.maximum(np.clip(offsets[1:] - order + 1 - start, 0, len(at)), a)
                counts += b - a
                for k in range(len(self.languages)):
                    run = np.concatenate([[0.0], np.cumsum(self.table[k][at], dtype=np.float64)])
                    sums[:, k] += run[b] - run[a]
        return _softmax(self.temperature * sums / np.maximum(counts, 1)[:, None])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], dimensions: int = 16, epochs: int = 6, rate: float = 0.5) -> LanguageModel:
    """Train on (buckets, counts, language) rows; each fifth row calibrates instead."""
    languages = sorted({lang for _, _, lang in rows})
    number = {lang: k for k, lang in enumerate(languages)}
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    kept = [r for i, r in enumerate(rows) if i % 5 == 4]
    train = [r for i, r in enumerate(rows) if i % 5 != 4]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(train)):
            at, counts, lang = train[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embeddings[at]
            error = _softmax(mean @ softmax)
            error[number[lang]] -= 1
            back = softmax @ error
            softmax -= step * np.outer(mean, error)
            # Shares are tiny, so embeddings move by the gradient relative to the largest one.
            embeddings[at] -= step * np.outer(share / share.max(), back)
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ softmax).T))
    if kept:
        logits = np.array([(model.table[:, at] @ counts) / counts.sum() for at, counts, _ in kept])
        truth = np.array([number[lang] for _, _, lang in kept])
        own = np.arange(len(kept))
        temperatures = 2.0 ** np.arange(-3, 6, 0.5)
        loss = np.array([-np.log(_softmax(t * logits)[own, truth] + 1e-9).mean() for t in temperatures])
        model.temperature = float(temperatures[loss <= loss.min() + 0.01][0])  # the least certain of the good ones
        chances = _softmax(model.temperature * logits)
        right = chances.argmax(1) == truth
        model.least = float(np.quantile(chances.max(1)[right], 0.01)) if right.any() else 0.0
    return model


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` documents (``doc_id, text, lang``) of each language, taken by a hash of the id.

    Rows without text, language or letters are ignored.  The driver gets
    the subword counts of the sample only.
    """

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                data, _ = utf8(batch.column("text").slice(row, 1))
                found = np.zeros(BUCKETS, np.int64)
                for start in range(0, len(data), _PIECE):
                    for order in _ORDERS:
                        found += np.bincount(subwords(data[start : min(start + _PIECE + order - 1, len(data) - 1)], order), minlength=BUCKETS)
                at = np.flatnonzero(found)
                if len(at):
                    yield pa.record_batch(
                        {"doc_id": batch.column("doc_id").slice(row, 1), "lang": batch.column("lang").slice(row, 1), "at": pa.array([at.astype("<u2").tobytes()], pa.binary()), "n": pa.array([found[at].astype("<f4").tobytes()], pa.binary())}
                    )

    usable = docs.where(has_letter(F.col("text")) & F.col("lang").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))[F.col("lang")]
    drawn = F.xxhash64("doc_id", F.lit("language")).bitwiseAND(F.lit((1 << 30) - 1)) / (1 << 30)
    rows = usable.where(drawn <= share).mapInArrow(run, "doc_id long, lang string, at binary, n binary").toArrow().to_pylist()
    rows.sort(key=lambda r: ((r["doc_id"] or 0) * 2654435761 % 2**32, r["doc_id"] or 0, r["at"]))
    return fit([(np.frombuffer(r["at"], "<u2").astype(np.int64), np.frombuffer(r["n"], "<f4"), r["lang"]) for r in rows])


def has_letter(text):
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every document, from its text alone.

    A text that is null or has no letter is ``und`` with score 0 and not accepted.
    """

    def run(batches):
        names = np.array(model.languages, object)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                chances = model.scores(some.column("text"))
                letters = some.column("letters").to_numpy(zero_copy_only=False)
                score = np.where(letters, chances.max(1), 0.0)
                yield pa.record_batch(
                    {
                        "doc_id": some.column("doc_id"),
                        "lang_pred": pa.array(np.where(letters, names[chances.argmax(1)], UNKNOWN), pa.string()),
                        "score": pa.array(score),
                        "accepted": pa.array(letters & (score >= model.least)),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), has_letter(F.col("text")).alias("letters"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")
