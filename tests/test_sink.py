"""The file sink's storage rules, on a local folder and through an Arrow
file system (the path object stores take)."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F
from pyarrow import fs as pafs

from gleaner.sources import bodies
from gleaner.sources.sink import Body, read_back, store_file, store_remote, write_files

LONG = "a" * 300 + ".qdpx"


def test_every_path_has_its_own_place_inside_the_root(spark, scratch_dir):
    places = {
        "out/f.qdpx": "out/f.qdpx",
        "a/x": "a/x",
        "/a/x": "%/a/x",
        "a//x": "a/%/x",
        "%/a/x": "%%/a/x",
        "../files/x": "%../files/x",
        "%../files/x": "%%../files/x",
        "./a/x": "%./a/x",
        "100%/x": "100%/x",
        "s:1/é ?.qdpx": "s:1/é ?.qdpx",
    }
    rows = [(path, path.encode()) for path in places]
    root = os.path.join(scratch_dir, "store")
    manifest = write_files(spark.createDataFrame(rows, "dest_path string, content binary"), root).collect()
    assert {r["dest_path"]: r["stored_path"] for r in manifest} == places
    for path, place in places.items():
        with open(os.path.join(root, place), "rb") as handle:
            assert handle.read() == path.encode()
    assert os.listdir(scratch_dir) == ["store"]


def test_names_the_storage_refuses_keep_their_bytes(spark, scratch_dir):
    rows = [(f"out/{LONG}", b"long"), (f"out/{LONG}b", None), ("out/short", b"PK\x03\x04")]
    files = spark.createDataFrame(rows, "dest_path string, content binary")
    manifest = write_files(files, scratch_dir).persist()
    found = {r["dest_path"]: r for r in manifest.collect()}
    assert found["out/short"]["action"] == "written" and found["out/short"]["error"] is None
    assert len({r["stored_path"] for r in found.values()}) == 3
    for path, content in rows[:2]:
        assert found[path]["action"] == "set_aside" and found[path]["error"]
        with open(os.path.join(scratch_dir, found[path]["stored_path"]), "rb") as handle:
            assert handle.read() == (content or b"")
    read = {r["dest_path"]: r for r in read_back(manifest, scratch_dir).collect()}
    assert {p: r["stored_bytes"] for p, r in read.items()} == {p: len(c or b"") for p, c in rows}
    assert all(read[p]["md5"] == hashlib.md5(c or b"").hexdigest() for p, c in rows)
    assert [read[p]["is_archive"] for p, _ in rows] == [False, False, True]
    manifest.unpersist()


def test_stored_bodies_are_copied_whole(spark, scratch_dir):
    large = os.urandom(1000) * 3000  # several pieces
    rows = [("out/large", large), (f"out/{LONG}", b"long"), ("out/empty", None)]
    files = spark.createDataFrame(rows, "dest_path string, content binary")
    placed = bodies.store_contents(files, os.path.join(scratch_dir, "bodies")).checkpoint()
    nowhere = placed.limit(1).select(F.lit("out/none").alias("dest_path"), *[F.lit(None).cast(t).alias(c) for c, t in placed.dtypes[1:]])
    root = os.path.join(scratch_dir, "store")
    found = {r["dest_path"]: r for r in write_files(placed.unionByName(nowhere), root).collect()}
    assert found[f"out/{LONG}"]["action"] == "set_aside"
    for path, content in [*rows, ("out/none", None)]:
        with open(os.path.join(root, found[path]["stored_path"]), "rb") as handle:
            assert handle.read() == (content or b"")
        assert found[path]["sha256"] == hashlib.sha256(content or b"").hexdigest()
    assert {r["action"] for r in write_files(placed, root).collect()} == {"unchanged", "set_aside"}


def test_small_bodies_share_a_file(spark, scratch_dir):
    rows = [("out/a", b"first"), ("out/none", None), ("out/b", os.urandom(1000) * 3000), ("out/c", b"last")]
    files = spark.createDataFrame(rows, "dest_path string, content binary").coalesce(1)
    placed = bodies.store_contents(files, os.path.join(scratch_dir, "bodies#1"), shared=True).checkpoint()
    assert len({r["stored_at"].rpartition("#")[0] for r in placed.collect()}) == 1
    root = os.path.join(scratch_dir, "store")
    manifest = {r["dest_path"]: r for r in write_files(placed, root).collect()}
    read = {r["dest_path"]: r["content"] for r in bodies.with_contents(placed).collect()}
    for path, content in rows:
        with open(os.path.join(root, manifest[path]["stored_path"]), "rb") as handle:
            assert handle.read() == read[path] == (content or b"")
        assert manifest[path]["sha256"] == hashlib.sha256(content or b"").hexdigest()


def test_a_folder_is_made_once(tmp_path, monkeypatch):
    made, makedirs = [], os.makedirs
    monkeypatch.setattr(os, "makedirs", lambda path, **options: (made.append(path), makedirs(path, **options)))
    for name in ("a", "b", "c"):
        assert store_file(str(tmp_path / "d" / name), b"abc")[2] == "written"
    assert made == [str(tmp_path / "d")]


def test_local_write_is_idempotent(tmp_path):
    target = str(tmp_path / "d" / "f.qdpx")
    assert store_file(target, b"abc")[2] == "written"
    assert store_file(target, b"abc")[2] == "unchanged"
    assert store_file(target, b"abcd")[2] == "written"
    assert store_file(str(tmp_path / "d" / "e.qdpx"), None) == (0, hashlib.sha256(b"").hexdigest(), "written")
    assert sorted(os.listdir(tmp_path / "d")) == ["e.qdpx", "f.qdpx"]


def test_arrow_file_system_write_is_idempotent(tmp_path):
    filesystem = pafs.LocalFileSystem()
    key = str(tmp_path / "store" / "d" / "f.qdpx")
    assert store_remote(filesystem, key, b"abc")[2] == "written"
    assert store_remote(filesystem, key, b"abc")[2] == "unchanged"
    assert store_remote(filesystem, key, b"xyz")[2] == "written"
    with open(key, "rb") as handle:
        assert handle.read() == b"xyz"
    assert os.listdir(tmp_path / "store" / "d") == ["f.qdpx"]
    with pytest.raises(OSError):
        store_remote(filesystem, str(tmp_path / "store" / LONG), b"x")


def test_a_file_is_replaced_whole_or_not_at_all(tmp_path):
    filesystem, key = pafs.LocalFileSystem(), str(tmp_path / "f")
    store_remote(filesystem, key, b"old")

    def pieces(broken):
        yield b"ne"
        assert (tmp_path / "f").read_bytes() == b"old"
        if broken:
            raise OSError("broke off")
        yield b"w"

    body = lambda broken: Body(3, hashlib.sha256(b"new").hexdigest(), lambda: pieces(broken))
    with pytest.raises(OSError):
        store_remote(filesystem, key, body(True))
    assert (tmp_path / "f").read_bytes() == b"old" and os.listdir(tmp_path) == ["f"]
    assert store_remote(filesystem, key, body(False))[2] == "written"
    assert (tmp_path / "f").read_bytes() == b"new" and os.listdir(tmp_path) == ["f"]
