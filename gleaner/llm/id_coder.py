"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks of equal length.  Three models predict the next id:
what followed the last two ids (order 2), what followed the last id (order 1),
and how often each id comes in the chunk (order 0).  Orders 2 and 1 start empty
in every block and learn from each id.  The models share the coder's range by
how often each was right in the chunk, separately for each level of confidence.
These shares and the frequencies of order 0 stand in the chunk's header; with
it, a block can be read without any other, and carries its own checksum.

All blocks of a chunk advance together, one id a step, so every step is a few
numpy operations over the blocks.  The range coder keeps its state in one number
(rANS): it writes from the last id to the first and reads from the first.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
MAX_ID = (1 << 16) - 1

_HEADER = struct.Struct("<4sIQIII")  # name, ids in a block, all ids, blocks, bytes of the tables, their checksum
_NAME = b"TID3"
_WIDE_HEADER = struct.Struct("<4sQ")  # name, bytes of the run of high parts, which comes first
_WIDE_NAME = b"TID2"
_SLOTS1, _SLOTS2 = 1 << 10, 1 << 11
_SHARE, _FREQUENCY = 12, 18  # shares of the models add up to 2**12, frequencies of order 0 to 2**18
_LEVELS = 32  # confidence of order 2 (4), of order 1 (4), and whether both expect the same id
_STEPS = 128
_START = 1 << 32  # the coder's state before the first id is written, and after the last is read
_U = np.uint64
#: Confidence after an id by (as expected, confidence before), and whether the expected id stays.
_SURE = np.array([1, 1, 1, 2, 1, 2, 3, 3], np.int32)
_STAYS = np.array([0, 0, 1, 1, 1, 1, 1, 1], bool)


class _Orders:
    """Orders 2 and 1 of every block: the id expected after a context, and how sure that is (two bits)."""

    def __init__(self, blocks: int):
        self.first = np.stack([np.arange(blocks) * _SLOTS2, blocks * _SLOTS2 + np.arange(blocks) * _SLOTS1])
        self.expected = np.zeros(blocks * (_SLOTS1 + _SLOTS2), np.int32)

    def places(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where the contexts of the next ids stand, for both orders (the last axis but one)."""
        one = last * 40503
        found = np.stack([(one + before * 30011 >> 3) & (_SLOTS2 - 1), (one >> 4) & (_SLOTS1 - 1)], -2)
        found += self.first[:, : last.shape[-1]]
        return found

    @staticmethod
    def level(found: np.ndarray) -> np.ndarray:
        sure = found & 3
        return (sure[0] << 2) + sure[1] + (((found[0] ^ found[1]) < 4) << 4)

    def learn(self, at: np.ndarray, found: np.ndarray, marked: np.ndarray) -> None:
        """``marked`` are the ids times four."""
        case = (found & 3) + (((found ^ marked) < 4) << 2)
        self.expected[at] = np.where(_STAYS.take(case), found & -4, marked) + _SURE.take(case)


def _scaled(counts: np.ndarray, bits: int) -> np.ndarray:
    """``counts`` in proportion, adding up to ``2**bits``; what occurs keeps at least 1."""
    total = int(counts.sum())
    if not total:
        return np.concatenate([[1 << bits], np.zeros(len(counts) - 1, np.int64)])
    kinds = int((counts > 0).sum())
    scaled = np.where(counts > 0, 1 + counts * ((1 << bits) - kinds) // total, 0)
    scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
    return scaled


def _active(total: int, blocks: int, step: int) -> int:
    """Blocks that still have an id at ``step``: all but perhaps the last."""
    return blocks - (total - (blocks - 1) * BLOCK_IDS <= step)


def _sums(ids: np.ndarray) -> list[int]:
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return [zlib.crc32(data[at : at + 4 * BLOCK_IDS]) for at in range(0, len(data), 4 * BLOCK_IDS)]


def _predict(columns: np.ndarray, total: int) -> np.ndarray:
    """For every id three times its level, plus 0 if order 2 expects it, 1 if only order 1 does, 2 if neither."""
    steps, blocks = columns.shape
    orders, kinds = _Orders(blocks), np.full((steps, blocks), 3 * _LEVELS, np.uint8)
    past = np.zeros((_STEPS + 2, blocks), np.int64)
    for start in range(0, steps, _STEPS):
        own = columns[start : start + _STEPS]
        past[:2] = past[-2:]
        past[2 : 2 + len(own)] = own
        places = orders.places(past[1:-1], past[:-2])
        marked = past[2:].astype(np.int32) << 2
        for i in range(len(own)):
            n = _active(total, blocks, start + i)
            at = places[i][:, :n]
            found = orders.expected.take(at)
            right = (found ^ marked[i, :n]) < 4
            kinds[start + i, :n] = 3 * orders.level(found) + np.where(right[0], 0, 2 - right[1])
            orders.learn(at, found, marked[i, :n])
    return kinds


def encode_ids(ids: np.ndarray) -> bytes:
    """One chunk with all of ``ids`` (unsigned, up to 32 bits, in order).

    Where some are above 65535, their high and low 16 bits are coded as two runs.
    """
    total = len(ids)
    if total and int(ids.max()) > MAX_ID:
        high = encode_ids(ids >> 16)
        return _WIDE_HEADER.pack(_WIDE_NAME, len(high)) + high + encode_ids(ids & MAX_ID)
    blocks, steps = -(-total // BLOCK_IDS), min(total, BLOCK_IDS)
    if not total:
        return _HEADER.pack(_NAME, BLOCK_IDS, 0, 0, 0, 0)
    padded = np.zeros(blocks * BLOCK_IDS, np.uint16)
    padded[:total] = ids
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T[:steps])
    kinds = _predict(columns, total)

    counts = np.bincount(kinds.reshape(-1), minlength=3 * _LEVELS + 1)[:-1].reshape(_LEVELS, 3)
    shares = np.stack([_scaled(c + 1, _SHARE) for c in counts])
    alone = np.bincount(columns[(kinds % 3 == 2) & (kinds < 3 * _LEVELS)], minlength=MAX_ID + 1)
    frequencies = _scaled(alone, _FREQUENCY)
    share = np.append(shares.reshape(-1), 1).astype(_U)
    share_from = np.append((np.cumsum(shares, 1) - shares).reshape(-1), 0).astype(_U)
    often, often_from = frequencies.astype(_U), (np.cumsum(frequencies) - frequencies).astype(_U)

    state, row = np.full(blocks, _START, _U), np.arange(blocks)
    out, free = np.zeros((blocks, steps + 2), np.uint32), np.full(blocks, steps + 2)
    for start in reversed(range(0, steps, _STEPS)):
        kind, own = kinds[start : start + _STEPS], columns[start : start + _STEPS]
        new = kind % 3 == 2
        f1, s1 = share.take(kind), share_from.take(kind)
        f0, s0 = np.where(new, often.take(own), _U(1 << _FREQUENCY)), np.where(new, often_from.take(own), _U(0))
        f0 = np.maximum(f0, _U(1))
        most, rest1, rest0 = (f1 * f0) << _U(64 - _SHARE - _FREQUENCY), _U(1 << _SHARE) - f1, _U(1 << _FREQUENCY) - f0
        for i in reversed(range(len(own))):
            n = _active(total, blocks, start + i)
            x = state[:n]
            full = np.flatnonzero(x >= most[i, :n])
            if len(full):
                free[full] -= 1
                out[full, free[full]] = x[full] & _U(0xFFFFFFFF)
                x[full] >>= _U(32)
            x += x // f0[i, :n] * rest0[i, :n] + s0[i, :n]
            x += x // f1[i, :n] * rest1[i, :n] + s1[i, :n]
    out[row, free - 1], out[row, free - 2] = state & _U(0xFFFFFFFF), state >> _U(32)
    free -= 2
    sizes = steps + 2 - free
    tables = zlib.compress(np.concatenate([_sums(ids), sizes, shares.reshape(-1), frequencies]).astype("<u4").tobytes())
    header = _HEADER.pack(_NAME, BLOCK_IDS, total, blocks, len(tables), zlib.crc32(tables))
    return b"".join([header, tables, *(out[b, free[b] :].astype("<u4").tobytes() for b in range(blocks))])


def decode_ids(chunk: bytes) -> np.ndarray:
    """The ids of one chunk; a ``ValueError`` names the blocks whose checksum fails."""
    if chunk[:4] == _WIDE_NAME:
        size, at = _WIDE_HEADER.unpack_from(chunk)[1], _WIDE_HEADER.size
        return decode_ids(chunk[at : at + size]) << np.uint32(16) | decode_ids(chunk[at + size :])
    name, block_ids, total, blocks, size, check = _HEADER.unpack_from(chunk)
    if name != _NAME or block_ids != BLOCK_IDS:
        raise ValueError("not a chunk of token ids")
    if not total:
        return np.empty(0, np.uint32)
    tables = chunk[_HEADER.size : _HEADER.size + size]
    if zlib.crc32(tables) != check:
        raise ValueError("checksum differs in the header")
    sums, sizes, shares, frequencies = np.split(np.frombuffer(zlib.decompress(tables), "<u4"), np.cumsum([blocks, blocks, 3 * _LEVELS]))
    steps = min(total, BLOCK_IDS)
    data = np.frombuffer(chunk, np.uint8, offset=_HEADER.size + size)
    data = np.concatenate([data, np.zeros(4 * steps, np.uint8)]).view("<u4").astype(_U)
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    state = data[at] << _U(32) | data[at + 1]
    at += 2

    # By level and the state's last bits: which model is right, its share, and how far the bits reach into it.
    shares = shares.astype(np.int64)
    model = np.repeat(np.arange(3 * _LEVELS), shares)
    inside = (np.arange(len(model)) - (np.cumsum(shares) - shares)[model]).astype(_U)
    share, model = shares[model].astype(_U), (model % 3).astype(np.int8)
    alone = np.repeat(np.arange(MAX_ID + 1, dtype=np.int32), frequencies)
    often, often_from = frequencies.astype(_U), (np.cumsum(frequencies, dtype=np.int64) - frequencies).astype(_U)

    columns = np.zeros((BLOCK_IDS, blocks), np.uint32)
    orders = _Orders(blocks)
    last, before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    for step in range(steps):
        n = _active(total, blocks, step)
        x = state[:n]
        places = orders.places(last[:n], before[:n])
        found = orders.expected.take(places)
        slot = (orders.level(found).astype(np.int64) << _SHARE) + (x & _U((1 << _SHARE) - 1)).view(np.int64)
        x >>= _U(_SHARE)
        x *= share.take(slot)
        x += inside.take(slot)
        right = model.take(slot)
        own = np.where(right == 0, found[0], found[1]) >> 2
        new = np.flatnonzero(right == 2)
        y = x[new]
        low = y & _U((1 << _FREQUENCY) - 1)
        ids = alone.take(low.view(np.int64))
        own[new] = ids
        x[new] = (y >> _U(_FREQUENCY)) * often.take(ids) + low - often_from.take(ids)
        short = np.flatnonzero(x < _U(1 << 32))
        if len(short):
            own_at = at[short]
            x[short] = x[short] << _U(32) | data[own_at]
            at[short] = own_at + 1
        orders.learn(places, found, own << 2)
        columns[step, :n] = own
        before, last = last, own.astype(np.int64)
    ids = columns.T.reshape(-1)[:total]
    wrong = [b for b, (found, end) in enumerate(zip(_sums(ids), state.tolist())) if found != sums[b] or end != _START]
    if wrong:
        raise ValueError(f"checksum differs in blocks {wrong[:5]} of {blocks}")
    return ids
