"""Recording: the answers a harvest received, as the three response tables.

A harvest run keeps every answer it got in its stage tables (page rounds,
metadata answers, download chunks).  Recording reads them back and appends
them, one row per attempt, to ``page_responses``, ``metadata_responses``
and ``file_responses`` folders, so a later run can replay them with no
network.  Requests that got no row (replay of a missing response) record
nothing, so replaying the recording gives the same harvest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.sources import fs
from gleaner.sources.bodies import with_contents
from gleaner.sources.storage import committed_attempt
from gleaner.sources.tables import conform


def _stage_tables(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    attempts = [a for a in (committed_attempt(spark, p) for p in paths) if a]
    if not attempts:
        return None
    return spark.read.parquet(*attempts)


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [f"{folder}/{name}" for name in fs.list_names(spark, folder) if name.startswith(prefix)]


def recorded_responses(spark: SparkSession, run_location: str, transport=None) -> dict[str, DataFrame]:
    """The answers of the harvest run at ``run_location``, per response table.

    ``transport`` is the one the run asked; a run over recorded responses left
    their bytes there.
    """
    out = {}
    pages = _stage_tables(spark, _numbered(spark, f"{run_location}/page_rounds", "round_"))
    if pages is not None:
        out["page_responses"] = conform(pages.filter(F.col("fetched_at").isNotNull()), "page_responses")
    meta = _stage_tables(spark, [f"{run_location}/metadata"])
    if meta is not None:
        out["metadata_responses"] = conform(meta.filter(F.col("fetched_at").isNotNull()), "metadata_responses")
    files = _stage_tables(spark, _numbered(spark, f"{run_location}/downloads", "chunk_"))
    if files is not None:
        files = files.filter(F.col("fetched_at").isNotNull())
        files = with_contents(files) if "stored_at" in files.columns else transport.contents(files)
        out["file_responses"] = conform(files, "file_responses")
    return out


def record_responses(spark: SparkSession, run_location: str, out_root: str, transport=None) -> dict[str, str]:
    """Append the run's answers to ``out_root/{table}.parquet`` folders;
    returns the folder of each table."""
    folders = {}
    for name, df in recorded_responses(spark, run_location, transport).items():
        folder = os.path.join(out_root, f"{name}.parquet")
        df.write.mode("append").parquet(folder)
        folders[name] = folder
    return folders


REQUEST_KEYS = {
    "page_responses": ["query_id", "page_start"],
    "metadata_responses": ["base_url", "dataset_persistent_id"],
    "file_responses": ["download_url"],
}


def compact(responses: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The answer that counts of every request in response table ``name``.

    Returns the table with one recorded row per request, its latest, and per
    request the time of that row and how many ``removed`` rows it stands for.
    Bodies of other attempts are dropped before anything is moved.
    """
    keys = REQUEST_KEYS[name]
    latest = responses.groupBy(*keys).agg(
        F.max("fetched_at").alias("fetched_at"), (F.count(F.lit(1)) - 1).alias("removed")
    )
    kept = responses.join(latest, [*keys, "fetched_at"], "left_semi").dropDuplicates(keys)
    return kept.select(*responses.columns), latest
