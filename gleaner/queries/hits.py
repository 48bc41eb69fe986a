"""Jobs over the hits of the kept search pages: normalised fields, the
download gate, metadata checks, URLs and names, the requests the harvest
must send, and reports on what the searches found."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gleaner.operators import coverage
from gleaner.operators import items as item_ops
from gleaner.operators import reports
from gleaner.operators.ledger import fetch_requests
from gleaner.operators.metadata import dataset_requests as distinct_dataset_requests
from gleaner.operators.searches import valid_searches
from gleaner.plans.frames import checked_hits, hits_of
from gleaner.queries.shape import shaped
from gleaner.sources.replay import latest_file_responses
from gleaner.sources.tables import load_inputs, read_table

HIT_KEY_DDL = "query_id string, page_start bigint, pos int"


def _hits(spark: SparkSession, root: str):
    return item_ops.explode_items(read_table(spark, root, "searches"), read_table(spark, root, "page_responses"))


def explode_items(spark: SparkSession, root: str):
    """One row per hit of the kept pages, fields normalised from loose JSON."""
    return shaped(
        _hits(spark, root),
        f"{HIT_KEY_DDL}, is_object boolean, name string, dataset_name string, dataset_persistent_id string, "
        "file_id string, url string, can_download boolean, base_url string, out_dir string",
    )


def filter_downloadable(spark: SparkSession, root: str):
    """Object hits with whether the harvest may try to download them."""
    return shaped(item_ops.filter_downloadable(_hits(spark, root)), f"{HIT_KEY_DDL}, downloadable boolean")


def check_metadata(spark: SparkSession, root: str):
    """Every hit's dataset-metadata state from the recorded answers."""
    checked = checked_hits(load_inputs(spark, root))
    return shaped(checked, f"{HIT_KEY_DDL}, metadata_state string, meta_status int")


def resolve_urls(spark: SparkSession, root: str):
    """Download URL of each downloadable hit."""
    return shaped(item_ops.resolve_urls(_hits(spark, root)), f"{HIT_KEY_DDL}, download_url string, has_locator boolean")


def name_files(spark: SparkSession, root: str):
    """Stored name and destination path of each downloadable hit."""
    return shaped(
        item_ops.name_files(_hits(spark, root)), f"{HIT_KEY_DDL}, file_name string, dest_path string, unsafe boolean"
    )


def unsafe_names(spark: SparkSession, root: str):
    """Downloadable hits whose stored name would leave the search's folder."""
    return shaped(
        item_ops.unsafe_names(_hits(spark, root)),
        f"{HIT_KEY_DDL}, name string, file_id string, file_name string, out_dir string",
    )


def dataset_requests(spark: SparkSession, root: str):
    """One metadata request per distinct (repository, dataset)."""
    return shaped(
        distinct_dataset_requests(_hits(spark, root)),
        "base_url string, dataset_persistent_id string, n_hits bigint, n_searches bigint",
    )


def fetch_plan(spark: SparkSession, root: str):
    """The distinct URLs to download after every earlier check."""
    checked = checked_hits(load_inputs(spark, root))
    return shaped(fetch_requests(checked), "download_url string, n_hits bigint, n_searches bigint")


def replay_files(spark: SparkSession, root: str):
    """The recorded answer a single download of each planned URL would get."""
    inputs = load_inputs(spark, root)
    plan = fetch_requests(checked_hits(inputs)).select("download_url")
    latest = latest_file_responses(inputs.file_responses)
    answered = plan.join(latest, "download_url", "left").select(
        "download_url",
        F.coalesce("responded", F.lit(False)).alias("responded"),
        "http_status",
        "error",
        "n_bytes",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
    )
    return shaped(
        answered,
        "download_url string, responded boolean, http_status int, error string, n_bytes bigint, attempts bigint",
    )


def discovered_files(spark: SparkSession, root: str):
    """Distinct files found across repositories, with how often and by how many searches."""
    return shaped(
        reports.discovered_files(_hits(spark, root)),
        "base_url string, file_id string, name string, dataset_persistent_id string, n_hits bigint, "
        "n_searches bigint, downloadable_any boolean",
    )


def top_file_names(spark: SparkSession, root: str, k: int = 20):
    """The k most common hit names."""
    return shaped(reports.top_file_names(_hits(spark, root), k), "rank int, name string, n_hits bigint")


def repeated_hits(spark: SparkSession, root: str):
    """Files returned at two or more positions within one search."""
    return shaped(
        reports.repeated_hits(_hits(spark, root)),
        "query_id string, file_id string, n_times bigint, first_page_start bigint, first_pos int, "
        "last_page_start bigint, last_pos int",
    )


def shared_urls(spark: SparkSession, root: str):
    """Download URLs wanted by hits of two or more searches."""
    resolved = item_ops.resolve_urls(_hits(spark, root))
    return shaped(
        reports.shared_urls(resolved),
        "download_url string, n_searches bigint, n_hits bigint, query_ids array<string>",
    )


def metadata_state_counts(spark: SparkSession, root: str):
    """Per repository, how metadata checks ended."""
    checked = checked_hits(load_inputs(spark, root))
    return shaped(
        reports.metadata_state_counts(checked),
        "base_url string, metadata_state string, n_hits bigint, n_datasets bigint",
    )


def approx_distinct_datasets(spark: SparkSession, root: str):
    """Per repository, an estimate of the distinct datasets the searches touched."""
    return shaped(
        reports.approx_distinct_datasets(hits_of(load_inputs(spark, root))),
        "base_url string, datasets_est double, hits bigint",
    )


def redundant_searches(spark: SparkSession, root: str):
    """Which searches can be left out without missing a file that all of them together lead to."""
    hits = item_ops.resolve_urls(_hits(spark, root))
    found = coverage.redundant_searches(valid_searches(read_table(spark, root, "searches")), hits)
    return shaped(found, "query_id string, n_urls bigint, dropped boolean")
