"""Jobs over the whole harvest: the stored, restartable run with its files,
ledger and summary, stop mode, restarts, incremental reruns, and the
reports a team reads from the ledger.

Jobs that must leave files and tables behind run ``HarvestJob`` in a new
folder under the session's checkpoint root and return what it published.
Reports that only read the ledger compute it as one lazy plan over the
recorded responses.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import reports
from gleaner.operators.ledger import fetch_requests
from gleaner.operators.metadata import dataset_requests
from gleaner.operators.searches import valid_searches
from gleaner.plans.frames import harvest_frames
from gleaner.plans.job import HarvestJob, Interrupted
from gleaner.queries.shape import shaped
from gleaner.sources import packs
from gleaner.sources.packs import PACK_BYTES
from gleaner.sources.recorder import REQUEST_KEYS, compact
from gleaner.sources.sink import read_back
from gleaner.sources.storage import new_run_folder, read_stage, write_stage
from gleaner.sources.tables import HarvestInputs, load_inputs, read_table

LEDGER_DDL = (
    "query_id string, page_start bigint, pos int, file_id string, name string, metadata_state string, "
    "download_url string, file_name string, dest_path string, http_status int, outcome string, fatal boolean"
)
FILES_DDL = (
    "dest_path string, query_id string, page_start bigint, pos int, download_url string, n_bytes bigint, "
    "sha256 string, n_saves bigint"
)
HIT_KEYS = ["query_id", "page_start", "pos"]
# Responses recorded before this instant make up the first run of ``ledger_upsert``.
UPSERT_CUTOFF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
# Stage after which ``harvest_restart`` interrupts its first attempt.
RESTART_INTERRUPT_STAGE = "downloads/chunk_1"
RESTART_DOWNLOAD_CHUNKS = 4


def run_harvest(
    spark: SparkSession, inputs: HarvestInputs, location: str, on_error: str = "record", **options
):
    return HarvestJob(spark, inputs.searches, inputs.transport(), location, on_error=on_error, **options).run()


def harvest_ledger(spark: SparkSession, root: str):
    """The whole harvest in record mode; returns the published ledger."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "harvest_ledger"))
    return shaped(result.ledger, LEDGER_DDL)


def harvest_ledger_stop(spark: SparkSession, root: str):
    """The harvest in stop mode: each search ends at its first fatal hit."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "harvest_ledger_stop"), "stop")
    return shaped(
        result.ledger,
        "query_id string, page_start bigint, pos int, download_url string, file_name string, dest_path string, "
        "http_status int, outcome string, stopped boolean",
    )


def harvest_files(spark: SparkSession, root: str):
    """The files the harvest leaves on storage, one row per destination path."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "harvest_files"))
    return shaped(result.files, FILES_DDL)


def harvest_restart(spark: SparkSession, root: str):
    """A harvest interrupted part way and started again at the same location;
    returns the final ledger, equal to an uninterrupted run's."""
    inputs = load_inputs(spark, root)
    location = new_run_folder(spark, "harvest_restart")
    options = {"download_chunks": RESTART_DOWNLOAD_CHUNKS}
    try:
        run_harvest(spark, inputs, location, interrupt_after=RESTART_INTERRUPT_STAGE, **options)
    except Interrupted:
        pass
    result = run_harvest(spark, inputs, location, **options)
    return shaped(result.ledger, "query_id string, page_start bigint, pos int, dest_path string, outcome string")


def _before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.filter(F.col("fetched_at") < F.lit(cutoff))


UPSERT_COMPARED = ["outcome", "http_status", "download_url", "dest_path"]


def ledger_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = UPSERT_CUTOFF):
    """Harvest with the responses recorded before ``cutoff``, store the
    ledger, then rerun with all responses and merge the new ledger into the
    store by hit key: changed rows replaced, vanished hits deleted, and only
    files whose winner changed rewritten."""
    inputs = load_inputs(spark, root)
    early = HarvestInputs(
        inputs.searches,
        _before(inputs.page_responses, cutoff),
        _before(inputs.metadata_responses, cutoff),
        _before(inputs.file_responses, cutoff),
    )
    location = new_run_folder(spark, "ledger_upsert")
    files_root = os.path.join(location, "storage")
    store = os.path.join(location, "ledger_store")
    columns = ["query_id", "page_start", "pos", "outcome", "http_status", "download_url", "dest_path"]
    stored_before = None
    for name, run_inputs in (("first", early), ("second", inputs)):
        result = run_harvest(
            spark, run_inputs, os.path.join(location, name), files_root=files_root, stored_before=stored_before
        )
        stored_before = result.files
        new = result.ledger.select(*columns)
        old = read_stage(spark, store)
        if old is None:
            flagged = new.withColumn("changed", F.lit(True))
        else:
            prior = old.select(*HIT_KEYS, *[F.col(c).alias(f"_old_{c}") for c in UPSERT_COMPARED], F.lit(True).alias("_was"))
            joined = new.join(prior, HIT_KEYS, "left")
            same = F.lit(True)
            for c in UPSERT_COMPARED:
                same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
            flagged = joined.select(*columns, (F.col("_was").isNull() | ~same).alias("changed"))
        # The merge appears whole: readers see the ledger before it or after it.
        stored = write_stage(flagged, store)
    return shaped(
        stored,
        "query_id string, page_start bigint, pos int, outcome string, http_status int, download_url string, "
        "dest_path string, changed boolean",
    )


# ---------------------------------------------------------------- reports

def _frames(spark: SparkSession, root: str, with_hash: bool = False):
    inputs = load_inputs(spark, root)
    return inputs, harvest_frames(inputs, with_hash=with_hash)


def harvest_summary(spark: SparkSession, root: str):
    """Per valid search: saves (overwrites counted), hits, fatal hits, ending."""
    inputs, frames = _frames(spark, root)
    return shaped(
        frames.summary(inputs.searches),
        "query_id string, total_processed bigint, n_hits bigint, n_fatal bigint, ended string",
    )


def outcome_counts(spark: SparkSession, root: str):
    """Hits per search and outcome."""
    _, frames = _frames(spark, root)
    return shaped(reports.outcome_counts(frames.ledger), "query_id string, outcome string, n_hits bigint")


def host_outcome_rates(spark: SparkSession, root: str):
    """Per repository, the share of hits ending in each outcome."""
    _, frames = _frames(spark, root)
    return shaped(
        reports.host_outcome_rates(frames.ledger), "base_url string, outcome string, n_hits bigint, share double"
    )


def path_collisions(spark: SparkSession, root: str):
    """Destination paths saved more than once."""
    _, frames = _frames(spark, root)
    return shaped(
        reports.path_collisions(frames.ledger),
        "dest_path string, n_saves bigint, n_urls bigint, first_query_id string, first_page_start bigint, first_pos int",
    )


def dataset_coverage(spark: SparkSession, root: str):
    """Per dataset, how many downloadable hits were saved."""
    _, frames = _frames(spark, root)
    return shaped(
        reports.dataset_coverage(frames.ledger),
        "base_url string, dataset_persistent_id string, hits bigint, downloadable bigint, saved bigint, complete boolean",
    )


def forbidden_datasets(spark: SparkSession, root: str):
    """Datasets whose files were refused."""
    _, frames = _frames(spark, root)
    return shaped(
        reports.forbidden_datasets(frames.ledger),
        "base_url string, dataset_persistent_id string, dataset_name string, forbidden bigint, saved bigint",
    )


def retry_candidates(spark: SparkSession, root: str):
    """Hits a follow-up run should try again."""
    _, frames = _frames(spark, root)
    return shaped(
        reports.retry_candidates(frames.ledger),
        "query_id string, page_start bigint, pos int, outcome string, http_status int, download_url string, dest_path string",
    )


def empty_saves(spark: SparkSession, root: str):
    """Saves that stored an empty file."""
    _, frames = _frames(spark, root)
    return shaped(
        reports.empty_saves(frames.ledger),
        "query_id string, page_start bigint, pos int, download_url string, dest_path string, http_status int",
    )


def content_duplicates(spark: SparkSession, root: str):
    """Stored files with identical bytes under different paths."""
    _, frames = _frames(spark, root, with_hash=True)
    return shaped(
        reports.content_duplicates(frames.files()),
        "sha256 string, n_bytes bigint, n_paths bigint, paths array<string>",
    )


def saved_bytes_per_search(spark: SparkSession, root: str):
    """Per search, bytes downloaded by saves and bytes still held after overwrites."""
    inputs, frames = _frames(spark, root)
    return shaped(
        reports.saved_bytes_per_search(valid_searches(inputs.searches), frames.ledger, frames.files()),
        "query_id string, saves bigint, bytes_saved bigint, files_kept bigint, bytes_kept bigint",
    )


def request_counts(spark: SparkSession, root: str):
    """Per search, requests sent to each service."""
    inputs, frames = _frames(spark, root)
    return shaped(
        reports.request_counts(valid_searches(inputs.searches), frames.pages, frames.ledger),
        "query_id string, page_requests bigint, metadata_requests bigint, distinct_datasets bigint, "
        "file_requests bigint, total_requests bigint",
    )


def missing_responses(spark: SparkSession, root: str):
    """Needed requests with no recorded response."""
    inputs, frames = _frames(spark, root)
    out = reports.missing_responses(
        frames.pages,
        dataset_requests(frames.hits),
        fetch_requests(frames.checked),
        inputs.page_responses,
        inputs.metadata_responses,
        inputs.file_responses,
    )
    return shaped(
        out,
        "kind string, query_id string, page_start bigint, base_url string, dataset_persistent_id string, download_url string",
    )


def orphan_responses(spark: SparkSession, root: str):
    """Recorded file responses no current hit asks for."""
    inputs, frames = _frames(spark, root)
    return shaped(
        reports.orphan_responses(inputs.file_responses, fetch_requests(frames.checked)),
        "download_url string, attempts bigint, last_at timestamp, last_status int",
    )


def record_responses(spark: SparkSession, root: str):
    """Run the harvest and record every answer it received into the three
    response tables; returns one row per recorded attempt with its service.

    Here recorded responses stand in for the network; with a live
    transport the same code records what the services said.
    """
    from gleaner.sources.recorder import record_responses as record

    inputs = load_inputs(spark, root)
    location = new_run_folder(spark, "record_responses")
    run_harvest(spark, inputs, os.path.join(location, "run"))
    folders = record(spark, os.path.join(location, "run"), os.path.join(location, "recorded"), inputs.transport())
    read = spark.read.parquet
    parts = [
        read(folders["page_responses"]).select(
            F.lit("search").alias("service"),
            F.concat_ws(" ", "query_id", F.col("page_start").cast("string")).alias("request"),
            "fetched_at", "http_status", "error", F.octet_length("body").cast("bigint").alias("n_bytes"),
        ),
        read(folders["metadata_responses"]).select(
            F.lit("metadata").alias("service"),
            F.concat_ws(" ", "base_url", "dataset_persistent_id").alias("request"),
            "fetched_at", "http_status", "error", F.lit(0).cast("bigint").alias("n_bytes"),
        ),
        read(folders["file_responses"]).select(
            F.lit("file").alias("service"), F.col("download_url").alias("request"),
            "fetched_at", "http_status", "error", F.length("content").cast("bigint").alias("n_bytes"),
        ),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return shaped(
        out, "service string, request string, fetched_at timestamp, http_status int, error string, n_bytes bigint"
    )


def stopped_searches(spark: SparkSession, root: str):
    """The searches a stop-mode harvest ended early, and whether a fatal hit
    or an unusable page ended them: the ones to look at before a rerun."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "stopped_searches"), "stop")
    return shaped(result.stopped, "query_id string, reason string")


def stage_downloads(spark: SparkSession, root: str):
    """Download every planned file once, straight to shared storage; returns
    where each body lies, its length and its hash."""
    inputs, frames = _frames(spark, root)
    location = new_run_folder(spark, "stage_downloads")
    staged = inputs.transport().stage(fetch_requests(frames.checked).select("download_url").distinct(), f"{location}/bodies")
    return shaped(
        write_stage(staged, f"{location}/downloads"),
        "download_url string, http_status int, n_bytes bigint, sha256 string, stored_at string",
    )


def _files_with_hits(result, *fields: str) -> DataFrame:
    """Stored files with ``fields`` of the hit whose save won each path."""
    return result.files.join(result.hits.select(*HIT_KEYS, *fields), HIT_KEYS)


def verify_files(spark: SparkSession, root: str):
    """Read every stored file back and compare it with the size and checksum its hit reports."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "verify_files"))
    files = _files_with_hits(result, "reported_size", "reported_md5")
    checked = files.join(read_back(result.files, f"{result.location}/storage"), "dest_path")
    return shaped(
        checked.withColumn("n_bytes", F.col("stored_bytes"))
        .withColumn("size_matches", F.col("n_bytes") == F.col("reported_size"))
        .withColumn("md5_matches", F.col("md5") == F.lower("reported_md5")),
        "dest_path string, download_url string, n_bytes bigint, reported_size bigint, md5 string, "
        "reported_md5 string, size_matches boolean, md5_matches boolean, is_archive boolean",
    )


def file_origins(spark: SparkSession, root: str):
    """The source, dataset, citation and download time of every stored file, for credit and tracing."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "file_origins"))
    files = _files_with_hits(result, "base_url", "dataset_persistent_id", "dataset_name", "citation")
    origins = shaped(
        files,
        "dest_path string, base_url string, download_url string, sha256 string, fetched_at timestamp, "
        "dataset_persistent_id string, dataset_name string, citation string",
    )
    return write_stage(origins, f"{result.location}/origins")


def pack_files(spark: SparkSession, root: str, pack_bytes: int = PACK_BYTES):
    """Copy the harvest's files into few large containers; returns the index that says where each lies."""
    result = run_harvest(spark, load_inputs(spark, root), new_run_folder(spark, "pack_files"))
    index = packs.pack_files(result.files, f"{result.location}/storage", f"{result.location}/packed", pack_bytes)
    return shaped(index, "dest_path string, pack string, start_at bigint, n_bytes bigint, sha256 string")


def compact_responses(spark: SparkSession, root: str, target: str | None = None):
    """Write the response tables with only the answers that count (under
    ``target``, a new run folder by default), so that replays read less and
    give the same harvest; returns one row per request."""
    target = target or new_run_folder(spark, "compact_responses")
    columns = (
        "service string, query_id string, page_start bigint, base_url string, dataset_persistent_id string, "
        "download_url string, fetched_at timestamp, http_status int, removed bigint"
    )
    out = None
    for service, name in (("search", "page_responses"), ("metadata", "metadata_responses"), ("file", "file_responses")):
        keys = REQUEST_KEYS[name]
        kept, counts = compact(read_table(spark, root, name), name)
        kept.write.parquet(f"{target}/{name}.parquet")
        stored = spark.read.parquet(f"{target}/{name}.parquet").select(*keys, "http_status")
        absent = [c for c in ("query_id", "page_start", "base_url", "dataset_persistent_id", "download_url") if c not in keys]
        rows = counts.join(stored, keys).select("*", F.lit(service).alias("service"), *[F.lit(None).alias(c) for c in absent])
        part = shaped(rows, columns)
        out = part if out is None else out.unionByName(part)
    return out
