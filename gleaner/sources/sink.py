"""Binary file sink: write each stored file's bytes to its destination path.

Spark has no writer for one raw file per row, so executors write them from
Arrow batches.  Each file is written to a hidden temporary name in the same
folder and renamed over the destination, so a reader never sees a partial
file, and a task retried after a lost executor rewrites the same bytes.  A
file that already holds exactly the bytes to write is left alone, so a second
run changes nothing.

The root is any folder Spark can name.  A path without a scheme belongs to
the session's default file system, as everywhere in Spark, so on a cluster it
never means an executor's own disk.  Folders of the local file system (a
mount all executors share) are written directly, all others through Arrow.
On an object store a file is put whole in one request, which is already
atomic, so no temporary name is needed.

Every destination path has a place of its own under the root, and is stored
as it is named.  Only the parts ``..``, ``.`` and the empty part (of ``/a`` or
``a//b``), which would name another place, get a ``%`` in front, as do the
parts that already look like such a name.  When the storage refuses a name
(too long, or a folder has it), the bytes go to ``%aside`` under the root, and
the manifest says so, with the storage's error.
"""

from __future__ import annotations

import errno
import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from gleaner.sources import fs

MANIFEST_SCHEMA = StructType(
    [
        StructField("dest_path", StringType()),
        StructField("stored_path", StringType()),
        StructField("n_bytes", LongType()),
        StructField("sha256", StringType()),
        StructField("action", StringType()),
        StructField("error", StringType()),
    ]
)
_READ_CHUNK = 1 << 20
# Folder of the files whose names the storage refuses.
ASIDE = "%aside"
_MARKED_PARTS = re.compile(r"\.{0,2}|%+(\.{0,2}|aside)")
# Errors by which a file system refuses a name, and words object stores use for it.
_NAME_ERRORS = {errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST, errno.EINVAL, errno.EILSEQ}
_NAME_WORDS = ("TooLong", "name too long", "null byte", "null character")
# Schemes Arrow knows under another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def storage_path(dest_path: str) -> str:
    """The place of ``dest_path`` relative to the root; no two paths share one."""
    return "/".join(f"%{part}" if _MARKED_PARTS.fullmatch(part) else part for part in dest_path.split("/"))


def aside_path(dest_path: str) -> str:
    """Where the bytes of ``dest_path`` go when the storage refuses its name."""
    return f"{ASIDE}/{hashlib.sha256(dest_path.encode()).hexdigest()}"


def name_refused(error: Exception) -> bool:
    """Whether the storage refused the name itself; other errors fail the task, which Spark repeats."""
    return getattr(error, "errno", None) in _NAME_ERRORS or any(w in str(error) for w in _NAME_WORDS)


@dataclass(frozen=True)
class Body:
    """The bytes of a file, which may be larger than memory; ``pieces`` gives them anew at each call."""

    n_bytes: int
    sha256: str
    pieces: Callable[[], Iterable[bytes]]

    @classmethod
    def of(cls, content: Body | bytes | None) -> Body:
        if isinstance(content, Body):
            return content
        data = content or b""
        return cls(len(data), hashlib.sha256(data).hexdigest(), lambda: [data])

    @classmethod
    def at(cls, place: str, n_bytes: int, sha256: str) -> Body:
        """The body in the file at ``place`` (with its scheme), from the byte after ``#`` on if it shares the file."""
        shared = re.fullmatch(r"(.*)#([0-9]+)", place, re.DOTALL)

        def pieces():
            from pyarrow import fs as pafs

            filesystem, path = open_root(shared[1] if shared else place)
            with (filesystem or pafs.LocalFileSystem()).open_input_file(path) as stream:
                stream.seek(int(shared[2]) if shared else 0)
                left = n_bytes
                while left and (piece := stream.read(min(left, _READ_CHUNK))):
                    left -= len(piece)
                    yield piece

        return cls(n_bytes, sha256, pieces)


def _new_file(folder: str, path: str):
    """``path`` in ``folder``, opened for writing.  Asking for a folder that exists
    locks the one above it, so that comes only when the file cannot be made."""
    try:
        return open(path, "wb")
    except OSError:
        os.makedirs(folder, exist_ok=True)
        return open(path, "wb")


def store_file(target: str, content: Body | bytes | None, fsync: bool = False) -> tuple[int, str, str]:
    """Write one file atomically; returns (n_bytes, sha256, action).

    The rename makes the file appear whole or not at all, also after a
    process crash.  ``fsync`` also forces the bytes to the device before the
    rename, against power loss on a local disk, at about a millisecond per
    file that file systems serialise.
    """
    body = Body.of(content)
    if os.path.isfile(target) and os.path.getsize(target) == body.n_bytes and digests(open(target, "rb"))[1] == body.sha256:
        return body.n_bytes, body.sha256, "unchanged"
    folder = os.path.dirname(target)
    temporary = os.path.join(folder, f".{uuid.uuid4().hex}.part")
    try:
        with _new_file(folder, temporary) as handle:
            handle.writelines(body.pieces())
            if fsync:
                handle.flush()
                os.fsync(handle.fileno())
        os.replace(temporary, target)
    except BaseException:
        if os.path.exists(temporary):
            os.remove(temporary)
        raise
    return body.n_bytes, body.sha256, "written"


def store_remote(filesystem, key: str, content: Body | bytes | None) -> tuple[int, str, str]:
    """Put one file on an Arrow file system; returns (n_bytes, sha256, action).

    A file that already holds exactly these bytes is left alone.  Where files
    are written piece by piece (HDFS), the file gets its name once it is whole,
    and Arrow's move replaces one that has the name: a reader finds the old
    bytes, the new ones or, for a moment on HDFS, no file, but never a part.
    """
    from pyarrow import fs as pafs

    body = Body.of(content)
    info = filesystem.get_file_info(key)
    if info.type == pafs.FileType.File and info.size == body.n_bytes:
        if digests(filesystem.open_input_stream(key))[1] == body.sha256:
            return body.n_bytes, body.sha256, "unchanged"
    folder = posixpath.dirname(key)
    filesystem.create_dir(folder, recursive=True)
    renames = filesystem.type_name in ("hdfs", "local")
    written = f"{folder}/.{uuid.uuid4().hex}.part" if renames else key
    try:
        with filesystem.open_output_stream(written) as stream:
            for piece in body.pieces():
                stream.write(piece)
        if renames:
            filesystem.move(written, key)
    except BaseException:
        if renames and filesystem.get_file_info(written).type == pafs.FileType.File:
            filesystem.delete_file(written)
        raise
    return body.n_bytes, body.sha256, "written"


def digests(stream) -> tuple[int, str, str, bytes]:
    """Length, SHA-256, MD5 and first four bytes of an open file, read in pieces."""
    n_bytes, sha256, md5, head = 0, hashlib.sha256(), hashlib.md5(usedforsecurity=False), b""
    with stream:
        while chunk := stream.read(_READ_CHUNK):
            head = head or bytes(chunk[:4])
            n_bytes += len(chunk)
            sha256.update(chunk)
            md5.update(chunk)
    return n_bytes, sha256.hexdigest(), md5.hexdigest(), head


def open_root(root: str):
    """(Arrow file system or None for local folders, base path) of a root with a scheme."""
    scheme, rest = root.split(":", 1)
    if scheme == "file":
        return None, "/" + rest.lstrip("/")
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def write_files(
    files: DataFrame, root: str, partitions: int | None = None, fsync: bool = False, spread: bool = True
) -> DataFrame:
    """Write each row's bytes to its ``dest_path`` under ``root``; one manifest row per file.

    ``files`` has one row per distinct ``dest_path`` with its bytes as
    ``content`` (and, if known, their ``n_bytes`` and ``sha256``), or with
    ``n_bytes``, ``sha256`` and ``stored_at``, the file that holds them, which is
    copied in pieces whatever its size.  A NULL ``content``
    or ``stored_at`` writes an empty file.  Rows are hash-partitioned by path
    into ``partitions`` writers (the default parallelism by default), so
    writes proceed in parallel and a retried task rewrites the same paths.
    With ``spread`` false the rows are written in the partitions they
    arrive in (for input already spread over enough partitions).  The result
    is lazy: writing happens when it is computed, so persist it once.

    The manifest's ``action`` is ``written``, ``unchanged`` or, with ``error``,
    ``set_aside``.
    """
    n = partitions or files.sparkSession.sparkContext.defaultParallelism
    root = fs.qualified(files.sparkSession, root)
    placed = "stored_at" in files.columns
    known = [c for c in ("n_bytes", "sha256") if c in files.columns]
    value_columns = ["stored_at" if placed else "content", *(known if len(known) == 2 else [])]

    def body_of(value, *digest):
        if value is None or not digest:
            return Body.of(value)
        return Body.at(value, *digest) if placed else Body(*digest, lambda: [value])

    def write_batches(batches):
        filesystem, base = open_root(root)

        def put(place, content):
            target = f"{base.rstrip('/')}/{place}"
            return store_remote(filesystem, target, content) if filesystem else store_file(target, content, fsync)

        def store(path, content):
            try:
                return path, storage_path(path), *put(storage_path(path), content), None
            except (OSError, ValueError) as refusal:
                if not name_refused(refusal):
                    raise
                n_bytes, digest, _ = put(aside_path(path), content)
                return path, aside_path(path), n_bytes, digest, "set_aside", str(refusal)

        for batch in batches:
            stored = [store(path.as_py(), body_of(*(v.as_py() for v in value))) for path, *value in zip(*batch.columns)]
            columns = zip(*stored) if stored else [[]] * len(MANIFEST_SCHEMA.fields)
            types = [pa.int64() if f.name == "n_bytes" else pa.string() for f in MANIFEST_SCHEMA.fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=MANIFEST_SCHEMA.names)

    # A hash expression of the path, not the bare column: a grouping on
    # dest_path upstream would make a plain repartition redundant, and then
    # adaptive execution may coalesce that shuffle into a single writer.
    rows = files.select("dest_path", *value_columns)
    if spread:
        rows = rows.repartition(n, F.xxhash64("dest_path"))
    return rows.mapInArrow(write_batches, MANIFEST_SCHEMA)


def read_back(files: DataFrame, root: str) -> DataFrame:
    """What lies on storage for each row of a manifest: adds the stored bytes'
    ``stored_bytes``, ``md5`` and ``is_archive`` (they begin as a ZIP file does)
    to ``dest_path``.  Files are read in pieces, whatever their size."""
    root = fs.qualified(files.sparkSession, root)
    schema = StructType(
        [
            StructField("dest_path", StringType()),
            StructField("stored_bytes", LongType()),
            StructField("md5", StringType()),
            StructField("is_archive", BooleanType()),
        ]
    )

    def read_batches(batches):
        filesystem, base = open_root(root)
        for batch in batches:
            found = []
            for place in batch.column("stored_path").to_pylist():
                target = f"{base.rstrip('/')}/{place}"
                found.append(digests(filesystem.open_input_stream(target) if filesystem else open(target, "rb")))
            arrays = [
                batch.column("dest_path"),
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[2] for f in found], pa.string()),
                pa.array([f[3] == b"PK\x03\x04" for f in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    n = files.sparkSession.sparkContext.defaultParallelism
    return files.select("dest_path", "stored_path").repartition(n, F.xxhash64("dest_path")).mapInArrow(read_batches, schema)
