"""Coded passages of project archives in the REFI-QDA exchange format (.qdpx).

An archive is a ZIP file with the project's description, ``project.qde``, and
its sources.  The description holds a tree of codes, and for each text source
the stretches that researchers marked with them.  Archives are opened where they
lie: only the description and plain texts are read, never recordings or pictures.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.sources import fs
from gleaner.sources.sink import open_root
from gleaner.sources.storage import write_stage

_INTERNAL = "internal://"
_ROWS = 1024
_FIELDS = [
    ("dest_path", pa.string()), ("source", pa.string()), ("start_pos", pa.int64()), ("n_chars", pa.int64()),
    ("passage", pa.string()), ("code", pa.string()), ("code_path", pa.list_(pa.string())), ("reason", pa.string()),
]
_DDL = "dest_path string, source string, start_pos long, n_chars long, passage string, code string, code_path array<string>, reason string"


class BrokenProject(ValueError):
    """An archive that is not whole, with what is wrong."""


def _kind(element) -> str:
    return element.tag.rsplit("}", 1)[-1]


def _children(element, kind: str):
    return (child for child in element if _kind(child) == kind)


def code_paths(project) -> dict[str, list[str]]:
    """The names from the top of the code tree down to each code, by the code's id."""
    paths: dict[str, list[str]] = {}
    left = [(code, []) for book in _children(project, "CodeBook") for codes in _children(book, "Codes") for code in _children(codes, "Code")]
    while left:
        code, above = left.pop()
        path = [*above, code.get("name", "")]
        paths[code.get("guid", "")] = path
        left += [(below, path) for below in _children(code, "Code")]
    return paths


def _text(archive: zipfile.ZipFile, source) -> str | None:
    """The plain text of a source, None if it lies outside the archive."""
    for inline in _children(source, "PlainTextContent"):
        return inline.text or ""
    path = source.get("plainTextPath", "")
    if not path.startswith(_INTERNAL):
        return None
    wanted = f"sources/{path.removeprefix(_INTERNAL)}".lower()
    for name in archive.namelist():
        if name.lower() == wanted:
            return archive.read(name).decode("utf-8")
    raise BrokenProject(f"{path} is missing")


def _codings(source, text: str, paths: dict[str, list[str]]) -> Iterator[tuple[int, int, list[str]]]:
    """``(start, end, code path)`` for every code of every passage; codes of a source itself cover its whole text."""
    for part, start, end in [(source, 0, len(text)), *((s, s.get("startPosition"), s.get("endPosition")) for s in _children(source, "PlainTextSelection"))]:
        for coding in _children(part, "Coding"):
            for ref in _children(coding, "CodeRef"):
                path = paths.get(ref.get("targetGUID", ""))
                if path is None:
                    raise BrokenProject("a passage has a code that the code book lacks")
                if start is None or end is None or not 0 <= int(start) <= int(end) <= len(text):
                    raise BrokenProject("a passage lies outside its text")
                yield int(start), int(end), path


def read_project(stream) -> list[tuple[str, str, list[tuple[int, int, list[str]]]]]:
    """Name, text and codings of every text source in an open archive.

    Sources whose text lies outside the archive are left out.  Raises
    ``BrokenProject`` if anything needed is missing or damaged.
    """
    try:
        with zipfile.ZipFile(stream) as archive:
            names = [n for n in archive.namelist() if n.lower().endswith(".qde")]
            if not names:
                raise BrokenProject("no project description")
            project = ElementTree.fromstring(archive.read(names[0]))
            paths, found = code_paths(project), []
            for source in (e for e in project.iter() if _kind(e) in ("TextSource", "Representation")):
                text = _text(archive, source)
                if text is not None:
                    found.append((source.get("name", ""), text, list(_codings(source, text, paths))))
            return found
    except BrokenProject:
        raise
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, ValueError, NotImplementedError, RuntimeError) as error:
        raise BrokenProject(f"{type(error).__name__}: {error}") from error


def _read_projects(root: str):
    def run(batches):
        filesystem, base = open_root(root)
        for batch in batches:
            for dest_path, stored_path in zip(batch.column("dest_path").to_pylist(), batch.column("stored_path").to_pylist()):
                place = f"{base.rstrip('/')}/{stored_path}"
                try:
                    with filesystem.open_input_file(place) if filesystem else open(place, "rb") as stream:
                        sources = read_project(stream)
                except BrokenProject as broken:
                    yield _batch([(dest_path, None, None, None, None, None, None, str(broken))])
                    continue
                for name, text, codings in sources:
                    for at in range(0, len(codings), _ROWS):
                        yield _batch([(dest_path, name, a, b - a, text[a:b], path[-1], path, None) for a, b, path in codings[at : at + _ROWS]])

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), _FIELDS)], names=[n for n, _ in _FIELDS])


def coded_passages(files: DataFrame, root: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Open the stored archives ``files`` (``dest_path, stored_path`` under ``root``).

    Returns two tables stored under ``target``: the passages, one row for each
    passage and code (``dest_path, source, start_pos, n_chars, passage, code,
    code_path``, positions in characters), and the archives that are not whole
    (``dest_path, reason``), which give no passages and stop no other.
    """
    spark = files.sparkSession
    n = spark.sparkContext.defaultParallelism
    rows = files.select("dest_path", "stored_path").repartition(n, F.xxhash64("dest_path"))
    read = write_stage(rows.mapInArrow(_read_projects(fs.qualified(spark, root)), _DDL), f"{target}/read")
    broken = write_stage(read.where("reason IS NOT NULL").select("dest_path", "reason"), f"{target}/quarantine")
    return read.where("reason IS NULL").drop("reason"), broken
