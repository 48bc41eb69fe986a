"""Find personal data: fixed patterns first, then identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their
form.  They seed a search for lexical patterns: two words after which such
data stands.  Spark builds the graph of patterns and the identifiers that
follow them in the whole corpus, and scores both in turn: a pattern by the
share of its followers that are identifiers of good score, an identifier by
its best pattern.  Patterns of high score then reveal identifiers of unknown
form.  These are further seeds, whose other contexts may become patterns, until
no new one is found.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.jaccard_join import membership_filter, may_have
from gleaner.llm.words import ngram_hashes, placed_words, utf8
from gleaner.sources.storage import new_run_folder, write_stage

KINDS = ("email", "ip", "card", "phone")
#: Different seeds that a pattern needs, rounds of scoring, and least score of a pattern that reveals new identifiers.
SEEDS, ROUNDS, CONFIDENT = 3, 3, 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TRIM = "\"'()[]{}<>,;:.!?=|"
_TEXTS = 256


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[0::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all data of a known form, by start and then in the order of ``KINDS``."""
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((*m.span(), 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda f: (f[0], f[2]))]


def identifier_like(word: str) -> bool:
    """At least six characters, with an at sign or four digits."""
    return len(word) >= 6 and ("@" in word or len(_DIGIT.findall(word)) >= 4)


def _value(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.strip(_TRIM).encode(), digest_size=8).digest(), "little", signed=True)


class _Taken:
    """Where spans, given by start, leave room for another."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        self.starts = [a for a, _, _ in spans]
        self.ends = list(accumulate((b for _, b, _ in spans), max))

    def free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start


class _Contexts:
    """The words of some texts, each with a hash of the two words before it."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8(texts)
        self.starts, words, _ = placed_words(texts)
        self.before = np.zeros(len(words), np.int64)
        if len(words) > 2:
            self.before[2:] = ngram_hashes(words, 2)[:-1].view(np.int64)
        self.first = np.searchsorted(self.starts, self.offsets)
        for k in (0, 1):  # the first two words of a text have no such context
            at = self.first[:-1] + k
            self.before[at[at < self.first[1:]]] = 0

    def may_identify(self) -> list[int]:
        """Words with a context that hold an at sign or four digits."""
        if not len(self.starts):
            return []
        data = np.asarray(self.data)
        marks = np.concatenate([[0], np.cumsum(((data >= 0x30) & (data <= 0x39)) + 4 * (data == 0x40))])
        ends = np.append(self.starts[1:], len(data))
        return np.flatnonzero((marks[ends] - marks[self.starts] >= 4) & (self.before != 0)).tolist()

    def word(self, at: int) -> str:
        start = int(self.starts[at])
        end = int(self.starts[at + 1]) if at + 1 < len(self.starts) else len(self.data)
        end = min(end, int(self.offsets[np.searchsorted(self.offsets, start, "right")]))
        return self.data[start:end].tobytes().decode().rstrip(" \t\n\x0b\x0c\r")


def _seeds(batches):
    """Data of a known form, and words like identifiers as kind null, with their contexts."""
    for batch in batches:
        rows = []
        for start in range(0, batch.num_rows, _TEXTS):
            context = _Contexts(batch.column("text").slice(start, _TEXTS))
            for at in context.may_identify():
                word = context.word(at)
                if identifier_like(word):
                    rows.append((None, int(context.before[at]), _value(word)))
        for text in batch.column("text").to_pylist():
            spans = known_forms(text or "")
            if not spans:
                continue
            context, before, place = _Contexts(pa.array([text])), 0, 0
            for start, _, kind in spans:
                before, place = start, place + len(text[before:start].encode())
                at = int(np.searchsorted(context.starts, place, "right")) - 1
                if context.before[at]:
                    rows.append((kind, int(context.before[at]), _value(context.word(at))))
        kinds, contexts, values = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"kind": pa.array(kinds, pa.string()), "context": pa.array(contexts, pa.int64()), "value": pa.array(values, pa.int64())})


def _followers(bits: np.ndarray):
    """How often what follows each context; words that are no identifiers count as value null."""

    def run(batches):
        for batch in batches:
            counts: Counter = Counter()
            for start in range(0, batch.num_rows, _TEXTS):
                context = _Contexts(batch.column("text").slice(start, _TEXTS))
                for at in np.flatnonzero(may_have(bits, context.before) & (context.before != 0)).tolist():
                    word = context.word(at)
                    counts[int(context.before[at]), _value(word) if identifier_like(word) else None] += 1
            yield pa.record_batch(
                {"context": pa.array([c for c, _ in counts], pa.int64()), "value": pa.array([v for _, v in counts], pa.int64()), "n": pa.array(list(counts.values()), pa.int64())}
            )

    return run


def learn_patterns(docs: DataFrame) -> DataFrame:
    """``context, kind``: contexts (hashes of two words) after which identifiers stand, with the kind of their seeds."""
    folder = new_run_folder(docs.sparkSession, "personal-data")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    seen = write_stage(texts.mapInArrow(_seeds, "kind string, context long, value long").distinct(), f"{folder}/seen")
    possible = seen.groupBy("context").agg(F.count_distinct("value").alias("values")).where(f"values >= {SEEDS}").select("context")
    possible = write_stage(possible, f"{folder}/possible")
    found = texts.mapInArrow(_followers(membership_filter(possible)), "context long, value long, n long")
    graph = write_stage(found.groupBy("context", "value").agg(F.sum("n").alias("n")).join(possible, "context", "left_semi"), f"{folder}/graph")
    places = write_stage(seen.select("context", "value").distinct().join(possible, "context", "left_semi"), f"{folder}/places")
    certain = seen.where("kind IS NOT NULL").groupBy("value").agg(F.mode("kind", True).alias("kind")).withColumn("score", F.lit(1.0))
    seeds, before, step = write_stage(certain, f"{folder}/seeds"), 0, 0
    while True:
        patterns = places.join(seeds, "value").groupBy("context").agg(F.count("*").alias("seeds"), F.mode("kind", True).alias("kind")).where(f"seeds >= {SEEDS}")
        patterns = write_stage(patterns.select("context", "kind"), f"{folder}/patterns-{step}")
        own = graph.join(patterns, "context")
        values = seeds.select("value", "score")
        for turn in range(ROUNDS):
            scored = own.join(values, "value", "left").groupBy("context").agg((F.sum(F.col("n") * F.coalesce("score", F.lit(0.0))) / F.sum("n")).alias("score"))
            scored = write_stage(scored, f"{folder}/scores-{step}-{turn}")
            best = own.where("value IS NOT NULL").join(scored, "context").select("value", "score")
            values = best.union(seeds.select("value", "score")).groupBy("value").agg(F.max("score").alias("score"))
        chosen = write_stage(scored.where(F.col("score") >= CONFIDENT).join(patterns, "context").select("context", "kind", "score"), f"{folder}/chosen-{step}")
        size = chosen.count()
        if size <= before:
            return chosen.select("context", "kind")
        before, step = size, step + 1
        revealed = graph.where("value IS NOT NULL").join(chosen, "context").select("value", "kind", "score")
        seeds = revealed.union(seeds).groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).select("value", "best.kind", "best.score")
        seeds = write_stage(seeds, f"{folder}/seeds-{step}")


_SPANS = "array<struct<kind:string,start:long,end:long>>"
_CANDIDATES = "array<struct<context:long,start:long,end:long>>"


def personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``known`` (spans of a known form) and ``found`` (spans that
    patterns reveal), as kind, start and end in characters, end exclusive.

    Null and empty texts hold nothing.  Found spans never overlap known ones.
    Without ``patterns`` (``context, kind``) they are learned from ``docs``.
    """
    patterns = learn_patterns(docs) if patterns is None else patterns
    bits = membership_filter(patterns.select("context"))

    def candidates(texts: pa.Array, known: list) -> dict[int, list]:
        context, found = _Contexts(texts), {}
        row, place, chars, taken = -1, 0, 0, None
        for at in np.flatnonzero(may_have(bits, context.before) & (context.before != 0)).tolist():
            word = context.word(at)
            own = word.strip(_TRIM)
            if identifier_like(own):
                while context.starts[at] >= context.offsets[row + 1]:
                    row, taken = row + 1, None
                if taken is None:
                    place, chars, taken = int(context.offsets[row]), 0, _Taken(known[row])
                # Characters are counted on from the word before: all bytes but those that continue one.
                chars += int(np.count_nonzero(context.data[place : context.starts[at]] & 0xC0 != 0x80))
                place = int(context.starts[at])
                start = chars + len(word) - len(word.lstrip(_TRIM))
                if taken.free(start, start + len(own)):
                    found.setdefault(row, []).append((start, start + len(own), int(context.before[at])))
        return found

    def run(batches):
        listed = lambda rows, name, kind: pa.array(
            [[{name: k, "start": a, "end": b} for a, b, k in r] for r in rows], pa.list_(pa.struct([(name, kind), ("start", pa.int64()), ("end", pa.int64())]))
        )
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                known = [known_forms(t or "") for t in some.column("text").to_pylist()]
                found = candidates(some.column("text"), known)
                found = [found.get(i, []) for i in range(len(known))]
                yield pa.record_batch(
                    {"doc_id": some.column("doc_id"), "key": some.column("key"), "known": listed(known, "kind", pa.string()), "candidates": listed(found, "context", pa.int64())}
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text"))
    read = texts.mapInArrow(run, f"doc_id long, key long, known {_SPANS}, candidates {_CANDIDATES}")
    read = write_stage(read, f"{new_run_folder(docs.sparkSession, 'personal-data')}/spans")
    found = read.select("key", F.inline("candidates")).join(patterns, "context")
    found = found.groupBy("key").agg(F.collect_set(F.struct("start", "end", "kind")).alias("found"))
    in_order = F.transform(F.array_sort("found"), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.join(found, "key", "left").select("doc_id", "known", F.coalesce(in_order, F.array().cast(_SPANS)).alias("found"))
