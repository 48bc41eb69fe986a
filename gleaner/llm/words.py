"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow
batches with numpy.

A word is a run of characters other than space and the control characters
tab to carriage return.  Texts are hashed in pieces cut at white space, so
memory stays bounded however long one text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, np.int8)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
#: The same with runs of letters, digits and bytes above 127 apart from runs of other signs.
RUNS = np.where(_WORD_BYTE == 0, 0, 2).astype(np.int8)
RUNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, PIECE), base, np.uint64)
        steps[0] = 1
        _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(30))


def _hash_piece(piece: np.ndarray, values: np.ndarray, word_byte: np.ndarray):
    """Start positions and hashes of the words of one piece, which ends in white space."""
    kind = word_byte[piece]
    before = np.concatenate([[np.int8(0)], kind[:-1]])
    starts, ends = np.flatnonzero((kind != before) & (kind != 0)), np.flatnonzero((kind != before) & (before != 0))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(values[piece] * _powers_of(_MULTIPLIER, len(piece))[: len(piece)], out=sums[1:])
    inverse = _powers_of(pow(_MULTIPLIER, -1, 2**64), len(piece))
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line end, and where each begins (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    return np.frombuffer(ended.buffers()[2], np.uint8) if len(ended) else np.empty(0, np.uint8), offsets


def hashed_words(texts: pa.Array, lower: bool = True, kinds: np.ndarray = _WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words
    begin (one more entry than texts).  A null text has no words.  ``kinds``
    (such as ``RUNS``) tells which bytes may share a word."""
    starts, hashes, offsets = placed_words(texts, lower, kinds)
    return hashes, np.searchsorted(starts, offsets)


def placed_words(texts: pa.Array, lower: bool = True, kinds: np.ndarray = _WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts in ``utf8(texts)``, its hash, and where each text starts."""
    data, offsets = utf8(texts)
    values = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
    starts, hashes, at = [], [], int(offsets[0]) if len(offsets) else 0
    while at < offsets[-1]:
        end = min(at + PIECE, int(offsets[-1]))
        while end < offsets[-1]:
            gaps = np.flatnonzero(_WORD_BYTE[data[at:end]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + PIECE, int(offsets[-1]))
        s, h = _hash_piece(data[at:end], values, kinds)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64), offsets
    return np.concatenate(starts), np.concatenate(hashes), offsets


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` successive words (across texts too: the
    caller picks the positions that lie inside one text)."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * np.uint64(pow(_MULTIPLIER, 2 * k + 3, 2**64))
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct word shingles of every text.  A text of fewer words
    has its whole sequence as the one shingle; without words the set is empty."""
    words, bounds = hashed_words(texts)
    windows = ngram_hashes(words, size)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            own = np.sort(windows[a : b - size + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            sets.append(ngram_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets
