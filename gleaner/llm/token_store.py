"""Store documents as token ids in compressed chunks, and read them back.

A stored corpus is a Parquet table with one row for each chunk: the ids of a
run of whole documents (see ``id_coder`` for the bytes), their doc_ids and
lengths, and the chunk's place in the corpus.  Spark's writer commits the
files, so a lost executor leaves no partial chunk, and any store that Spark
reaches will do.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.id_coder import decode_ids, encode_ids
from gleaner.llm.words import utf8

#: Ids in a chunk, more or less: a chunk ends with a group of texts that are encoded together.
CHUNK_IDS = 1 << 23
#: Bytes of texts encoded together, unless a single text has more.
_GROUP = 1 << 23
#: Characters of new words given to the tokenizer at once: it needs many times a text's size.
_PART = 1 << 18
#: When an encoder knows more pieces than this, it keeps those that came up again.
_REMEMBERED = 1 << 19
#: ASCII letters and digits, other visible signs, and white space.
_KIND = np.zeros(256, np.int8)
_KIND[[*range(0x21, 0x7F)]] = 2
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[[0x0A, 0x20]] = 3
# Last bytes of other characters count as signs, except those in which some white space ends.
_KIND[[b for b in range(0x8B, 0xC0) if b not in (0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)]] = 2
#: Pieces that begin with white space or a visible sign, and end with a visible one.
_CLOSED = r"(?s)^[ \n]*[\p{L}\p{M}\p{N}\p{P}\p{S}](.*[\p{L}\p{M}\p{N}\p{P}\p{S}])?$"


class TextEncoder:
    """Ids of texts under a byte-level BPE tokenizer file, as little-endian 32-bit integers.

    Such a tokenizer never joins a letter or digit with a sign or space after it, nor a sign with a space
    after it.  Texts are cut there, and each different piece is encoded once.  Tokenizers with other rules
    get whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        rules = json.loads(self.tokenizer.to_str())
        before = rules["pre_tokenizer"] or {}
        self.cuts = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and not rules["normalizer"] and rules["model"]["type"] == "BPE" and all(t["special"] for t in rules["added_tokens"])
        )
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(t) for t in vocabulary]  # one character stands for each byte
        # Piece 0 is the end of a text.
        self.known, self.uses = pa.array([None], pa.large_binary()), np.array([2])
        self.ids, self.counts = np.array([end_id], np.uint32), np.array([1])

    def _forget(self) -> None:
        keep = self.uses > 1
        if keep.sum() > _REMEMBERED // 2:
            keep[1:] = False
        self.known, self.ids = self.known.filter(pa.array(keep)), self.ids[np.repeat(keep, self.counts)]
        self.uses, self.counts = self.uses[keep], self.counts[keep]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(array("I", e.ids), np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.LargeBinaryArray) -> None:
        """Encode new pieces and remember them."""
        texts = pieces.cast(pa.large_string())
        closed = pc.match_substring_regex(texts, _CLOSED) if self.cuts else pa.array([False] * len(texts))
        # White space after a visible sign always begins something new, so such pieces stay apart in one text.
        # Those without any in front get a line end, whose id is taken away again.
        known, others = texts.filter(closed), texts.filter(pc.invert(closed))
        bare = pc.match_substring_regex(known, r"^[^ \n]")
        joined = pc.binary_join_element_wise(pc.if_else(bare, "\n", "").cast(pa.large_string()), known, pa.scalar("", pa.large_string()))
        bare = bare.to_numpy(zero_copy_only=False)
        ids, counts = [], []
        ends = np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)
        at = done = 0
        while at < len(joined):
            stop = max(at + 1, int(np.searchsorted(ends, done + _PART, "right")))
            found = self._encode(["".join(joined.slice(at, stop - at).to_pylist())])[0]
            after = np.searchsorted(np.cumsum(self.bytes_of[found]), ends[at:stop] - done, "right")
            ids.append(np.delete(found, np.concatenate([[0], after[:-1]])[bare[at:stop]]))
            counts.append(np.diff(after, prepend=0) - bare[at:stop])
            at, done = stop, int(ends[stop - 1])
        alone = self._encode(others.to_pylist())
        self.known = pa.concat_arrays([self.known, known.cast(pa.large_binary()), others.cast(pa.large_binary())])
        self.ids = np.concatenate([self.ids, *ids, *alone])
        self.counts = np.concatenate([self.counts, *counts, np.array([len(i) for i in alone], np.int64)])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has.  The end id follows each text; a null text is empty."""
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        data, offsets = utf8(texts)
        ends = offsets[1:] - 1
        cut = np.zeros(len(data) + 1, bool)
        if self.cuts:
            kind = _KIND[data]
            before, after = kind[:-1], kind[1:]
            cut[1:-1] = (after > before) & (before > 0)
        cut[offsets] = cut[ends] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        if len(self.known) > _REMEMBERED:
            self._forget()
        different = pieces.dictionary
        new = different.filter(pc.is_null(pc.index_in(different, value_set=self.known)))
        if len(new):
            self._learn(new)
        places = pc.index_in(different, value_set=self.known).to_numpy()
        self.uses[places] += 1
        piece = places[pieces.indices.to_numpy()]
        last = np.searchsorted(cuts, ends)
        piece[last] = 0
        counts = self.counts[piece]
        stops = np.cumsum(counts)
        first = (np.cumsum(self.counts) - self.counts)[piece]
        ids = self.ids[np.repeat(first - (stops - counts), counts) + np.arange(stops[-1])]
        return ids, np.diff(stops[last], prepend=0)

    def __call__(self, text: str) -> bytes:
        """The ids of a text, the end id last."""
        return self.encode(pa.array([text]))[0].astype("<u4").tobytes()


@lru_cache(1)
def _encoder(tokenizer_file: str, end_id: int, changed: int) -> TextEncoder:
    """Tasks that run in one process after each other share what they remember."""
    return TextEncoder(tokenizer_file, end_id)


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // _GROUP
    starts = [0, *(1 + np.flatnonzero(np.diff(group))).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


def _write(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]):
        encoder, part, number = _encoder(tokenizer_file, end_id, os.stat(tokenizer_file).st_mtime_ns), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0

        def chunk():
            return pa.record_batch(
                {
                    "part": pa.array([part], pa.int64()),
                    "number": pa.array([number], pa.int64()),
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "ids": pa.array([encode_ids(np.concatenate(ids))], pa.binary()),
                }
            )

        for batch in batches:
            for group in _groups(batch):
                found, counts = encoder.encode(group.column("text"))
                doc_ids += group.column("doc_id").to_pylist()
                lengths += counts.tolist()
                ids.append(found)
                size += len(found)
                if size >= CHUNK_IDS:
                    yield chunk()
                    doc_ids, lengths, ids, size, number = [], [], [], 0, number + 1
        if ids:
            yield chunk()

    return run


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole text and store the ids in ascending doc_id order.

    A null text counts as empty; each document ends with ``end_id``.  Null
    doc_ids come first, and repeated doc_ids are ordered by their text.
    ``folder`` must not exist.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = "part long, number long, doc_ids array<long>, lengths array<long>, ids binary"
    ordered.mapInArrow(_write(tokenizer_file, end_id), schema).write.mode("errorifexists").parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row in range(batch.num_rows):
            part, number, doc_ids, lengths, chunk = (batch.column(c)[row].as_py() for c in ("part", "number", "doc_ids", "lengths", "ids"))
            ids = decode_ids(chunk)
            ends = np.cumsum(lengths, dtype=np.int64)
            data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths)]
            yield pa.record_batch(
                {
                    "part": pa.array([part] * len(sums), pa.int64()),
                    "number": pa.array([number] * len(sums), pa.int64()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "at": pa.array(ends - lengths),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and its ``ids`` (with the end id) of every stored document."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column("lengths")[row].as_py()
                ids = pa.array(decode_ids(batch.column("ids")[row].as_py()).astype(np.int32))
                yield pa.record_batch({"doc_id": pa.array(batch.column("doc_ids")[row].as_py(), pa.int64()), "ids": pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), ids)})

    return spark.read.parquet(folder).select("doc_ids", "lengths", "ids").mapInArrow(run, "doc_id long, ids array<int>")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every chunk: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids_crc32`` of its ids."""
    chunks = spark.read.parquet(folder)
    sizes = chunks.select("part", "number", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).selectExpr("part", "sum(n) over (order by part) - n as before")
    inside = sizes.selectExpr("part", "number", "sum(n) over (partition by part order by number) - n as inside")
    first = inside.join(parts, "part").selectExpr("part", "number", "before + inside as first")
    schema = "part long, number long, doc_id long, at long, n_tokens long, ids_crc32 long"
    found = chunks.mapInArrow(_documents, schema).join(first, ["part", "number"])
    return found.select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
