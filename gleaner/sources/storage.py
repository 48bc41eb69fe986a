"""Where jobs keep their stage outputs, and how they persist them.

Stage outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``: every executor can read it, and it survives the
loss of any executor.  On a local master without that setting, a fresh
folder is created and set as the session's checkpoint folder, so tests and
single-machine runs need no setup; on a cluster the setting is required.

Each stage attempt writes a fresh folder inside the stage's folder; once
Spark has committed it, an empty marker named after the attempt is created
under ``_COMMITTED`` (attempt names start with a time stamp, so the latest
marker names the current output).  A restarted job reads committed stages
back instead of recomputing them, so their requests are never sent again,
and starts a new attempt for the others: nothing written earlier is
deleted or overwritten, and a half-written attempt is simply never read.
Markers go through Hadoop's file system API, so the checkpoint folder may
be on a distributed file system or an object store.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from gleaner.sources import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (created for a local master)."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="gleaner-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "gleaner-runs", job, uuid.uuid4().hex)


COMMITTED = "_COMMITTED"


def committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """All committed attempt folders of the stage at ``path``, oldest first."""
    return [f"{path}/{n}" for n in fs.list_names(spark, f"{path}/{COMMITTED}") if n.startswith("attempt-")]


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The latest committed attempt folder of the stage at ``path``, if any."""
    attempts = committed_attempts(spark, path)
    return attempts[-1] if attempts else None


def is_done(spark: SparkSession, path: str) -> bool:
    return committed_attempt(spark, path) is not None


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new attempt of the stage at ``path``, commit it and
    return the table read back.

    Reading back cuts the lineage: later stages never recompute (or resend)
    what this one did.
    """
    spark = df.sparkSession
    attempt = f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{attempt}")
    fs.touch(spark, f"{path}/{COMMITTED}/{attempt}")
    return spark.read.parquet(f"{path}/{attempt}")


def read_stage(spark: SparkSession, path: str) -> DataFrame | None:
    """The committed output of the stage at ``path``, or None."""
    attempt = committed_attempt(spark, path)
    return spark.read.parquet(attempt) if attempt else None


def stage(spark: SparkSession, path: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """The committed stage at ``path``, or ``build()`` written there first."""
    done = read_stage(spark, path)
    if done is not None:
        return done
    return write_stage(build(), path, partition_by)
