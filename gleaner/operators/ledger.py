"""The harvest ledger: one outcome per search hit, and what follows from it.

Outcomes (first rule that matches): not an object ``malformed_item``;
permission flag false ``not_downloadable``; metadata request unanswered
``metadata_failed``; no URL and no file id ``no_locator``; a name that would
leave the folder ``unsafe_name``; download unanswered ``fetch_failed``;
HTTP 403 ``forbidden``; any other HTTP 400-599 ``http_error``; otherwise
``saved`` (even an empty body or a 204).  ``malformed_item``,
``metadata_failed``, ``fetch_failed`` and ``http_error`` are fatal: a run that
stops on errors ends its search there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.states import is_fatal_expr, outcome_expr
from gleaner.operators.items import HIT_KEYS
from gleaner.operators.keys import salted_lookup

LEDGER_COLUMNS = [
    "query_id",
    "page_start",
    "pos",
    "file_id",
    "name",
    "metadata_state",
    "download_url",
    "file_name",
    "dest_path",
    "http_status",
    "outcome",
    "fatal",
]
# Extra per-hit columns kept next to the ledger for reports and the file sink.
LEDGER_CONTEXT = ["base_url", "out_dir", "dataset_persistent_id", "dataset_name", "is_object", "can_download"]
DOWNLOAD_COLUMNS = ["file_fetched_at", "n_bytes", "sha256"]


def reaches_download() -> F.Column:
    """Hits that pass every check that comes before their download."""
    return (
        F.col("is_object")
        & F.col("can_download")
        & (F.col("metadata_state") != "transport_error")
        & F.col("download_url").isNotNull()
        & ~F.coalesce(F.col("unsafe"), F.lit(False))
    )


def fetch_requests(checked: DataFrame) -> DataFrame:
    """The distinct download URLs to fetch, with how many hits and searches want each."""
    return checked.filter(reaches_download()).groupBy("download_url").agg(
        F.count(F.lit(1)).alias("n_hits"), F.count_distinct("query_id").alias("n_searches")
    )


def classify_outcomes(checked: DataFrame, file_answers: DataFrame) -> DataFrame:
    """Give every hit its outcome.

    ``checked`` holds hits with download fields and ``metadata_state``;
    ``file_answers`` has one row per download_url with ``responded``,
    ``http_status``, ``fetched_at`` and optionally ``n_bytes``/``sha256``.
    Returns the ledger columns plus context and download columns.
    """
    answers = file_answers.select(
        "download_url",
        F.col("responded").alias("_f_responded"),
        F.col("http_status").alias("_f_status"),
        F.col("fetched_at").alias("_f_fetched_at"),
        (F.col("n_bytes") if "n_bytes" in file_answers.columns else F.lit(None).cast("bigint")).alias("_f_n_bytes"),
        (F.col("sha256") if "sha256" in file_answers.columns else F.lit(None).cast("string")).alias("_f_sha256"),
    )
    reached = reaches_download()
    joined = salted_lookup(checked, answers, ["download_url"], reached)
    outcome = outcome_expr(
        F.col("is_object"),
        F.col("can_download"),
        F.col("metadata_state"),
        F.col("download_url"),
        F.col("unsafe"),
        F.col("_f_responded"),
        F.col("_f_status"),
    )
    return joined.select(
        *HIT_KEYS,
        "file_id",
        "name",
        "metadata_state",
        "download_url",
        "file_name",
        "dest_path",
        F.when(reached, F.col("_f_status")).alias("http_status"),
        outcome.alias("outcome"),
        is_fatal_expr(outcome).alias("fatal"),
        *LEDGER_CONTEXT,
        F.when(reached, F.col("_f_fetched_at")).alias("file_fetched_at"),
        F.when(reached, F.col("_f_n_bytes")).alias("n_bytes"),
        F.when(reached, F.col("_f_sha256")).alias("sha256"),
    )


def cut_at_failure(ledger: DataFrame) -> DataFrame:
    """Per search, keep hits up to and including the first fatal one in
    (page_start, pos) order; ``stopped`` marks that hit.

    The first fatal hit is a grouped minimum (combined map-side) joined back
    on query_id, so no search's hits are sorted in one task.
    """
    first = (
        ledger.filter(F.col("fatal"))
        .groupBy("query_id")
        .agg(F.min(F.struct("page_start", "pos")).alias("_first_fatal"))
    )
    here = F.struct("page_start", "pos")
    joined = ledger.join(first, "query_id", "left")
    return (
        joined.filter(F.col("_first_fatal").isNull() | (here <= F.col("_first_fatal")))
        .withColumn("stopped", F.coalesce(here == F.col("_first_fatal"), F.lit(False)))
        .drop("_first_fatal")
    )


def count_saved(searches: DataFrame, ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Per valid search: saves (overwrites counted), hits, fatal hits, and the
    state of its last requested page.  Searches without hits give zeros."""
    per_search = ledger.groupBy("query_id").agg(
        F.count_if(F.col("outcome") == "saved").alias("total_processed"),
        F.count(F.lit(1)).alias("n_hits"),
        F.count_if(F.col("fatal")).alias("n_fatal"),
    )
    last_page = pages.groupBy("query_id").agg(F.max(F.struct("page_start", "page_state")).alias("_last"))
    return (
        searches.select("query_id")
        .join(per_search, "query_id", "left")
        .join(last_page, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("total_processed", F.lit(0)).cast("bigint").alias("total_processed"),
            F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
            F.coalesce("n_fatal", F.lit(0)).cast("bigint").alias("n_fatal"),
            F.col("_last.page_state").alias("ended"),
        )
    )


def latest_per_path(ledger: DataFrame) -> DataFrame:
    """The file each destination path ends up holding: the last save in
    (query_id, page_start, pos) order wins; ``n_saves`` counts all saves.

    A grouped maximum over the path, combined map-side, so a path saved by a
    large share of hits is reduced before its shuffle.
    """
    saved = ledger.filter(F.col("outcome") == "saved")
    winner = F.max(
        F.struct("query_id", "page_start", "pos", "download_url", "file_fetched_at", "n_bytes", "sha256")
    ).alias("_w")
    grouped = saved.groupBy("dest_path").agg(winner, F.count(F.lit(1)).alias("n_saves"))
    return grouped.select(
        "dest_path",
        F.col("_w.query_id").alias("query_id"),
        F.col("_w.page_start").alias("page_start"),
        F.col("_w.pos").alias("pos"),
        F.col("_w.download_url").alias("download_url"),
        F.col("_w.file_fetched_at").alias("fetched_at"),
        F.coalesce(F.col("_w.n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(F.col("_w.sha256"), F.sha2(F.lit(b"").cast("binary"), 256)).alias("sha256"),
        "n_saves",
    )
