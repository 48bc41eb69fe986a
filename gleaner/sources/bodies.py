"""Downloaded bodies on shared storage.

A body goes from the answer straight to a file of its own, piece by piece, so
its size is bounded by the storage only; tables carry where it lies, its
length and its hash.  Every attempt writes a new name, and a name is passed on
only once its file is whole: a task repeated after a lost executor overwrites
nothing, and what a lost attempt left is never read.

Bodies that arrive as column values are small, and a file for each costs the
storage more than its bytes do.  They may share files: then ``#`` and the
number of the body's first byte follow the file's name.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from gleaner.sources import fs
from gleaner.sources.sink import Body, open_root

STORED = StructType(
    [StructField("n_bytes", LongType()), StructField("sha256", StringType()), StructField("stored_at", StringType())]
)


class BrokenBody(Exception):
    """The answer broke off before its end."""


def _pieces(body: bytes | Iterable[bytes] | None) -> Iterator[bytes]:
    if body is None or isinstance(body, bytes):
        yield body or b""
        return
    try:
        yield from body
    except Exception as exc:
        raise BrokenBody(f"{type(exc).__name__}: {exc}") from exc


def store_body(folder: str, body: bytes | Iterable[bytes] | None) -> dict:
    """Write ``body`` under ``folder`` (with its scheme); returns its ``STORED`` fields.

    A storage error is raised as it is, a broken answer as ``BrokenBody``.
    """
    from pyarrow import fs as pafs

    filesystem, base = open_root(folder)
    filesystem = filesystem or pafs.LocalFileSystem()
    name, n_bytes, digest = uuid.uuid4().hex, 0, hashlib.sha256()
    parent = f"{base.rstrip('/')}/{name[:2]}"
    filesystem.create_dir(parent, recursive=True)
    with filesystem.open_output_stream(f"{parent}/{name}") as stream:
        for piece in _pieces(body):
            stream.write(piece)
            n_bytes += len(piece)
            digest.update(piece)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest(), "stored_at": f"{folder.rstrip('/')}/{name[:2]}/{name}"}


def store_shared(folder: str, bodies: Iterable[bytes | None]) -> list[dict]:
    """Write ``bodies`` one after the other to one file under ``folder``; returns the ``STORED`` fields of each."""
    start, stored = 0, []

    def pieces():
        nonlocal start
        for body in bodies:
            body = body or b""
            stored.append({"n_bytes": len(body), "sha256": hashlib.sha256(body).hexdigest(), "stored_at": start})
            start += len(body)
            yield body

    file = store_body(folder, pieces())["stored_at"]
    return [s | {"stored_at": f"{file}#{s['stored_at']}"} for s in stored]


def store_contents(answered: DataFrame, folder: str, shared: bool = False) -> DataFrame:
    """``answered`` with its ``content`` column replaced by the ``STORED`` fields.

    With ``shared``, the bodies of a batch of rows lie in one file.
    """
    folder = fs.qualified(answered.sparkSession, folder)
    kept = [f for f in answered.schema.fields if f.name != "content"]
    names = [f.name for f in kept]

    def store_batches(batches):
        for batch in batches:
            contents = (content.as_py() for content in batch.column("content"))
            stored = store_shared(folder, contents) if shared else [store_body(folder, content) for content in contents]
            arrays = [batch.column(n) for n in names] + [
                pa.array([s["n_bytes"] for s in stored], pa.int64()),
                pa.array([s["sha256"] for s in stored], pa.string()),
                pa.array([s["stored_at"] for s in stored], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=names + STORED.names)

    return answered.mapInArrow(store_batches, StructType(kept + STORED.fields))


def with_contents(stored: DataFrame) -> DataFrame:
    """``stored`` with the bytes at its ``stored_at`` as ``content`` (NULL
    without a place); one body at a time is held."""

    def read_batches(batches):
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("stored_at", "n_bytes", "sha256")))
            for i, (place, *digest) in enumerate(places):
                content = None if place is None else b"".join(Body.at(place, *digest).pieces())
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, pa.array([content], pa.binary())], names=[*batch.schema.names, "content"]
                )

    return stored.mapInArrow(read_batches, StructType(stored.schema.fields + [StructField("content", BinaryType())]))
