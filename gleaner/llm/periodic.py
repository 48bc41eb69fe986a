"""Find passages in which the same words repeat again and again.

A run is a stretch of words that are equal to those ``period`` words further on,
as long as it goes.  Runs of four periods or more are found by matching blocks
of the text inside the text: such a run holds a block whose length is a power
of two, lies on a grid of that width, and returns exactly one period later or
earlier.  All words of many texts go into one suffix array, in which the
occurrences of a block are neighbours; a wavelet tree over it answers where a
block occurs next before and after its own place.  Both questions are asked for
all blocks at once.  An occurrence that touches its block starts a progression,
whose step is a candidate period; comparing words then gives the whole run.

Words are compared exactly, and memory grows in proportion to the longest text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run lasts at least so many periods, and at least so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Texts are searched together until they have so many words.
_TOGETHER = 1 << 19
_PIECE = 1 << 20
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class WaveletTree:
    """Order statistics over any slice of a permutation of ``0..n-1``, for many slices at once.

    Each level keeps one bit for each entry, with running counts every 64 entries.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            ones = (values >> shift & 1).astype(bool)
            bits = np.zeros((len(values) // 64 + 1) * 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[: len(packed)] = packed
            bits = bits.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((shift, bits, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(bits, before, at):
        """Set bits in front of each place."""
        inside = bits[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(inside)

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of each slice are smaller than its value."""
        found = np.zeros(len(low), np.int64)
        for shift, bits, before, zeros in self.levels:
            ones_low, ones_high = self._ones(bits, before, low), self._ones(bits, before, high)
            up = (value >> shift & 1).astype(bool)
            found += np.where(up, (high - ones_high) - (low - ones_low), 0)
            low, high = np.where(up, zeros + ones_low, low - ones_low), np.where(up, zeros + ones_high, high - ones_high)
        return found

    def select(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest entry (from 0) of each slice."""
        found = np.zeros(len(low), np.int64)
        for shift, bits, before, zeros in self.levels:
            ones_low, ones_high = self._ones(bits, before, low), self._ones(bits, before, high)
            smaller = (high - ones_high) - (low - ones_low)
            up = k >= smaller
            k = np.where(up, k - smaller, k)
            found |= up.astype(np.int64) << shift
            low, high = np.where(up, zeros + ones_low, low - ones_low), np.where(up, zeros + ones_high, high - ones_high)
        return found


def repeated_blocks(codes: np.ndarray):
    """The suffix array of all places whose next two words occur again, and the blocks to look up.

    Returns the places in suffix order and, for each power of two from 2 on,
    ``(length, block starts, slice starts, slice ends)``: the occurrences of a
    block are the places of its slice.  The array is sorted by twice as many
    words each time, and only where blocks are still equal.
    """
    n = len(codes)
    key = codes[:-1] * (int(codes.max()) + 1) + codes[1:]
    order = np.argsort(key, kind="stable")
    first, sizes = _groups(key[order])
    order, sizes = order[sizes > 1], sizes[sizes > 1]
    first, _ = _groups(key[order])
    suffixes, slots, length = order, np.arange(len(order)), 2
    name = len(order) + np.arange(n + 1)  # places that need no more sorting keep a name of their own
    name[order] = first
    blocks = []
    while len(order):
        on_grid = order % length == 0
        blocks.append((length, order[on_grid], name[order[on_grid]], name[order[on_grid]] + sizes[on_grid]))
        key = name[order] * (len(name) + len(suffixes)) + name[np.minimum(order + length, n)]
        sort = np.argsort(key, kind="stable")
        order, key = order[sort], key[sort]
        suffixes[slots] = order
        first, sizes = _groups(key)
        name[order] = slots[first]
        again = sizes > 1
        order, slots, sizes, length = order[again], slots[again], sizes[again], 2 * length
    return suffixes, blocks


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the group of equal neighbours of each entry starts, and its size."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(key)))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)


def candidate_periods(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods such that the words from each place on repeat after that period, one for each run at least."""
    none = np.empty(0, np.int64)
    if len(codes) < LEAST_WORDS:
        return none, none
    suffixes, blocks = repeated_blocks(codes)
    if not blocks:
        return none, none
    places = np.sort(suffixes)  # the tree holds a permutation: places by their number
    tree = WaveletTree(np.searchsorted(places, suffixes))
    length = np.concatenate([np.full(len(b), n) for n, b, _, _ in blocks])
    start, low, high = (np.concatenate([b[k] for b in blocks]) for k in (1, 2, 3))
    rank = tree.count_below(low, high, np.searchsorted(places, start))
    found = []
    for step in (-1, 1):
        there = (rank + step >= 0) & (rank + step < high - low)
        other = places[tree.select(low[there], high[there], rank[there] + step)]
        period, width = np.abs(other - start[there]), length[there]
        fits = (2 * period >= width) & (period < width)
        found.append((np.minimum(other, start[there])[fits], period[fits]))
    return tuple(map(np.concatenate, zip(*found)))


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries of two arrays agree from the start on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        end = min(at + step, n)
        differ = np.flatnonzero(a[at:end] != b[at:end])
        if len(differ):
            return at + int(differ[0])
        at, step = end, 4 * step
    return n


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period."""
    places, periods = candidate_periods(codes)
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    runs, at = [], 0
    while at < len(places):
        place, period = int(places[at]), int(periods[at])
        end = place + period + _equal_ahead(codes[place:], codes[place + period :])
        start = place - _equal_ahead(codes[:place][::-1], codes[: place + period][::-1])
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs.append((start, end - start, period))
        # Further candidates of this period inside the stretch would give it again.
        same = int(np.searchsorted(periods, period, "right"))
        at += int(np.searchsorted(places[at:same], end - period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _codes(text: bytes, number: count) -> np.ndarray:
    """A number for each word, equal for equal words of this text alone."""
    known = defaultdict(number.__next__)
    pieces = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in _pieces(text)]
    return np.concatenate([np.empty(0, np.int64), *pieces])


def _collapsed(text: bytes, n_words: int, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by a space; of each run only the first period stays."""
    keep, parts, at = np.ones(n_words, bool), [], 0
    for start, length, period in runs:
        keep[start + period : start + length] = False
    for words in _pieces(text):
        parts += [b" ".join(compress(words, keep[at : at + len(words)].tolist()))]
        at += len(words)
    return b" ".join(filter(None, parts)).decode()


def _search(ids: list[int | None], texts: list[bytes], codes: list[np.ndarray]) -> pa.RecordBatch:
    bounds = np.cumsum([0, *map(len, codes)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in ids]
    for start, length, period in find_runs(np.concatenate(codes)):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        runs[text].append((start - int(bounds[text]), length, period))
    return pa.record_batch(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_words": pa.array(map(len, codes), pa.int64()),
            "runs": pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], _RUNS),
            "collapsed": pa.array(map(_collapsed, texts, map(len, codes), runs), pa.string()),
        }
    )


def _search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, codes, number, size = [], [], [], count(), 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode())
            codes.append(_codes(texts[-1], number))
            size += len(codes[-1])
            if size >= _TOGETHER:
                yield _search(ids, texts, codes)
                ids, texts, codes, number, size = [], [], [], count(), 0
    if ids:
        yield _search(ids, texts, codes)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (``start, length, period`` in words, by
    start and period) and ``collapsed`` of every whole text.

    ``collapsed`` has the text's words joined by single spaces; of each run
    only the first period is left.  A null or empty text has no words; repeated
    rows are searched each on their own, and other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_search_all, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
