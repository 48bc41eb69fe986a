"""Pack many stored files into few large containers, with an index.

Files are laid end to end, each distinct content once, and cut into containers
by running totals, so no task ever walks over all files: a container takes
those that start in one stretch of half its size.  Larger files than that get
a container of their own.  Containers are written piece by piece and appear
whole under their names, so a task repeated after a lost executor leaves the
same bytes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.sources import fs
from gleaner.sources.sink import Body, open_root, store_file, store_remote
from gleaner.sources.storage import write_stage

PACK_BYTES = 128 << 20
_READ_CHUNK = 1 << 20


def planned_packs(files: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``sha256, n_bytes, stored_path, pack, start``: the container of each distinct content, and its place in the order of all.

    No container is longer than ``pack_bytes`` unless it holds a single file,
    and there are at most ``1 + 2 * (all bytes) / pack_bytes``.
    """
    contents = files.groupBy("sha256", "n_bytes").agg(F.min("stored_path").alias("stored_path"))
    alone = F.col("n_bytes") * 2 > pack_bytes
    large = contents.where(alone).withColumns({"pack": F.concat(F.lit("file-"), "sha256"), "start": F.lit(0).cast("long")})
    # Running totals inside 4096 groups of equal first digits, and over the groups.
    small = contents.where(~alone).withColumn("digits", F.substring("sha256", 1, 3))
    groups = small.groupBy("digits").agg(F.sum("n_bytes").alias("total"))
    groups = groups.select("digits", (F.sum("total").over(Window.orderBy("digits")) - F.col("total")).alias("before"))
    inside = F.sum("n_bytes").over(Window.partitionBy("digits").orderBy("sha256")) - F.col("n_bytes")
    small = small.withColumn("inside", inside).join(groups, "digits").withColumn("start", F.col("before") + F.col("inside"))
    small = small.withColumn("pack", F.format_string("pack-%010d", F.expr(f"(start * 2) div {int(pack_bytes)}")))
    columns = ["sha256", "n_bytes", "stored_path", "pack", "start"]
    return small.select(*columns).union(large.select(*columns))


def _opener(folder: str):
    """Opens files of a folder by name."""
    filesystem, base = open_root(folder)

    def opened(name: str):
        place = f"{base.rstrip('/')}/{name}"
        return filesystem.open_input_file(place) if filesystem else open(place, "rb")

    return opened


def _spread(rows: DataFrame) -> DataFrame:
    """Deal rows over a fixed number of tasks: adaptive execution would join them all into one, as it sees only names."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64("pack"))


def _write_packs(root: str, target: str):
    def run(batches):
        read = _opener(root)
        filesystem, folder = open_root(target)

        def pieces(members):
            for sha256, stored_path in members:
                found = hashlib.sha256()
                with read(stored_path) as stream:
                    while piece := stream.read(_READ_CHUNK):
                        found.update(piece)
                        yield piece
                if found.hexdigest() != sha256:
                    raise ValueError(f"{stored_path} no longer holds the bytes it was stored with")

        def write(pack, members, size):
            body = Body(size, "", lambda: pieces(members))
            place = f"{folder.rstrip('/')}/{pack}"
            store_remote(filesystem, place, body) if filesystem else store_file(place, body)

        for batch in batches:
            starts = []
            for pack, members in zip(batch.column("pack").to_pylist(), batch.column("members").to_pylist()):
                at = 0
                for member in members:
                    starts.append((member["sha256"], f"{target}/{pack}", at))
                    at += member["n_bytes"]
                write(pack, [(m["sha256"], m["stored_path"]) for m in members], at)
            columns = zip(*starts) if starts else ((), (), ())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["sha256", "pack", "start_at"])

    return run


def pack_files(files: DataFrame, root: str, target: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Copy the stored ``files`` (``dest_path, stored_path, n_bytes, sha256``
    under ``root``) into containers under ``target/packs``; returns the index,
    stored after them: ``dest_path, pack, start_at, n_bytes, sha256``.

    Files of equal bytes share one place, and empty files have one too.  Without files the index is empty.
    """
    spark = files.sparkSession
    if pack_bytes < 1:
        raise ValueError("a container needs at least one byte")
    member = F.struct("start", "sha256", "n_bytes", "stored_path")
    packs = planned_packs(files, pack_bytes).groupBy("pack").agg(F.array_sort(F.collect_list(member)).alias("members"))
    writer = _write_packs(fs.qualified(spark, root), fs.qualified(spark, f"{target}/packs"))
    places = write_stage(_spread(packs).mapInArrow(writer, "sha256 string, pack string, start_at long"), f"{target}/places")
    index = files.select("dest_path", "n_bytes", "sha256").join(places, "sha256")
    return write_stage(index.select("dest_path", "pack", "start_at", "n_bytes", "sha256"), f"{target}/index")


def packed_files(index: DataFrame) -> DataFrame:
    """``dest_path`` and ``content`` of the files in an index (or some of its rows), read from their containers."""

    def run(batches):
        opened, stream = None, None
        for batch in batches:
            for dest_path, pack, start_at, n_bytes in zip(*(batch.column(c).to_pylist() for c in ("dest_path", "pack", "start_at", "n_bytes"))):
                if pack != opened:
                    if stream:
                        stream.close()
                    folder, name = pack.rsplit("/", 1)
                    opened, stream = pack, _opener(folder)(name)
                stream.seek(start_at)
                yield pa.record_batch({"dest_path": pa.array([dest_path]), "content": pa.array([stream.read(n_bytes)], pa.binary())})
        if stream:
            stream.close()

    rows = _spread(index.select("dest_path", "pack", "start_at", "n_bytes")).sortWithinPartitions("pack", "start_at")
    return rows.mapInArrow(run, "dest_path string, content binary")
