"""Reports over the decoded pages, the hits and the ledger.

Every report is a grouped aggregation (combined map-side before its
shuffle) or an equi-join against a table with one row per key, so a search,
host, dataset or path that holds a large share of the rows is reduced in
many tasks before anything is gathered.  No report sorts one group in one
task or pairs up the members of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.http import host_of, is_http_failure, utc_day
from gleaner.functions.states import FETCHED_OUTCOMES, METADATA_REQUESTED_STATES
from gleaner.operators.items import HIT_KEYS

# Outcomes a follow-up run may change: failures outside the hit itself.
RETRYABLE_OUTCOMES = ["fetch_failed", "metadata_failed", "http_error"]
# Page states whose page could not be used.
BAD_PAGE_STATES = ["request_failed", "malformed", "api_error", "bad_total"]


def _count() -> Column:
    return F.count(F.lit(1))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


# ---------------------------------------------------------------- hits

def object_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(F.col("is_object"))


def discovered_files(hits: DataFrame) -> DataFrame:
    """Distinct (base_url, file_id) found by the searches, with occurrence
    counts and the name and dataset of the first occurrence."""
    first = F.min(F.struct("query_id", "page_start", "pos", "name", "dataset_persistent_id")).alias("_first")
    return (
        object_hits(hits)
        .filter(F.col("file_id").isNotNull())
        .groupBy("base_url", "file_id")
        .agg(
            first,
            _count().alias("n_hits"),
            F.count_distinct("query_id").alias("n_searches"),
            F.bool_or("can_download").alias("downloadable_any"),
        )
        .select(
            "base_url",
            "file_id",
            F.col("_first.name").alias("name"),
            F.col("_first.dataset_persistent_id").alias("dataset_persistent_id"),
            "n_hits",
            "n_searches",
            "downloadable_any",
        )
    )


def top_file_names(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty hit names, ties by name.

    Names are counted with a partial aggregation, then the top ``k`` are
    taken per partition and merged (a bounded top-k, not a global sort).
    """
    counts = (
        object_hits(hits)
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name")
        .agg(_count().alias("n_hits"))
    )
    top = counts.orderBy(F.col("n_hits").desc(), F.col("name").asc()).limit(k)
    # ``top`` holds at most k rows, so ranking them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("n_hits").desc(), F.col("name").asc()))
    return top.select(rank.cast("int").alias("rank"), "name", "n_hits")


def repeated_hits(hits: DataFrame) -> DataFrame:
    """(query_id, file_id) returned at two or more positions of one search."""
    here = F.struct("page_start", "pos")
    return (
        object_hits(hits)
        .filter(F.col("file_id").isNotNull())
        .groupBy("query_id", "file_id")
        .agg(_count().alias("n_times"), F.min(here).alias("_f"), F.max(here).alias("_l"))
        .filter(F.col("n_times") >= 2)
        .select(
            "query_id",
            "file_id",
            "n_times",
            F.col("_f.page_start").alias("first_page_start"),
            F.col("_f.pos").alias("first_pos"),
            F.col("_l.page_start").alias("last_page_start"),
            F.col("_l.pos").alias("last_pos"),
        )
    )


def shared_urls(resolved: DataFrame) -> DataFrame:
    """Download URLs wanted by hits of two or more searches.

    The list of searches per URL is built from distinct (url, search)
    pairs, so it is bounded by the number of searches, not of hits.
    """
    with_url = resolved.filter(F.col("download_url").isNotNull())
    per_pair = with_url.groupBy("download_url", "query_id").agg(_count().alias("_n"))
    return (
        per_pair.groupBy("download_url")
        .agg(
            _count().alias("n_searches"),
            F.sum("_n").cast("bigint").alias("n_hits"),
            F.sort_array(F.collect_list("query_id")).alias("query_ids"),
        )
        .filter(F.col("n_searches") >= 2)
    )


def approx_distinct_datasets(hits: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct datasets per repository (fixed-size
    sketches merged map-side), with the exact hit count."""
    return (
        object_hits(hits)
        .filter(F.col("dataset_persistent_id").isNotNull())
        .groupBy("base_url")
        .agg(
            F.approx_count_distinct("dataset_persistent_id", rsd=relative_sd).cast("double").alias("datasets_est"),
            _count().alias("hits"),
        )
    )


# ---------------------------------------------------------------- metadata

def metadata_state_counts(checked: DataFrame) -> DataFrame:
    """Per (base_url, metadata_state): hits and distinct datasets."""
    return checked.groupBy("base_url", "metadata_state").agg(
        _count().alias("n_hits"), F.count_distinct("dataset_persistent_id").alias("n_datasets")
    )


# ---------------------------------------------------------------- ledger

def outcome_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("query_id", "outcome").agg(_count().alias("n_hits"))


def host_outcome_rates(ledger: DataFrame) -> DataFrame:
    """Share of each outcome among a repository's hits.

    The window runs over the grouped counts (a few rows per host), never over
    the hits themselves.
    """
    counts = ledger.groupBy("base_url", "outcome").agg(_count().alias("n_hits"))
    total = F.sum("n_hits").over(Window.partitionBy("base_url"))
    return counts.withColumn("share", (F.col("n_hits") / total).cast("double"))


def path_collisions(ledger: DataFrame) -> DataFrame:
    """Destination paths saved two or more times; the first save is overwritten."""
    saved = ledger.filter(F.col("outcome") == "saved")
    return (
        saved.groupBy("dest_path")
        .agg(
            _count().alias("n_saves"),
            F.count_distinct("download_url").alias("n_urls"),
            F.min(F.struct("query_id", "page_start", "pos")).alias("_f"),
        )
        .filter(F.col("n_saves") >= 2)
        .select(
            "dest_path",
            "n_saves",
            "n_urls",
            F.col("_f.query_id").alias("first_query_id"),
            F.col("_f.page_start").alias("first_page_start"),
            F.col("_f.pos").alias("first_pos"),
        )
    )


def dataset_coverage(ledger: DataFrame) -> DataFrame:
    """Per dataset: hits, downloadable hits, saves, and whether all
    downloadable hits were saved."""
    rows = ledger.filter(F.col("is_object") & F.col("dataset_persistent_id").isNotNull())
    agg = rows.groupBy("base_url", "dataset_persistent_id").agg(
        _count().alias("hits"),
        F.count_if(F.col("outcome") != "not_downloadable").alias("downloadable"),
        F.count_if(F.col("outcome") == "saved").alias("saved"),
    )
    return agg.withColumn("complete", (F.col("downloadable") > 0) & (F.col("saved") == F.col("downloadable")))


def forbidden_datasets(ledger: DataFrame) -> DataFrame:
    """Datasets with at least one refused download (no dataset id is its own group)."""
    agg = ledger.groupBy("base_url", "dataset_persistent_id").agg(
        F.max("dataset_name").alias("dataset_name"),
        F.count_if(F.col("outcome") == "forbidden").alias("forbidden"),
        F.count_if(F.col("outcome") == "saved").alias("saved"),
    )
    return agg.filter(F.col("forbidden") > 0)


def retry_candidates(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("outcome").isin(RETRYABLE_OUTCOMES)).select(
        *HIT_KEYS, "outcome", "http_status", "download_url", "dest_path"
    )


def empty_saves(ledger: DataFrame) -> DataFrame:
    """Saves whose chosen download had no bytes (including 204 answers)."""
    empty = F.coalesce(F.col("n_bytes"), F.lit(0)) == 0
    return ledger.filter((F.col("outcome") == "saved") & empty).select(
        *HIT_KEYS, "download_url", "dest_path", "http_status"
    )


def content_duplicates(files: DataFrame) -> DataFrame:
    """Stored files with identical bytes under two or more paths.

    Grouping is by the SHA-256 of the full content.  ``paths`` is the
    report's payload: every path holding that content.
    """
    return (
        files.groupBy("sha256")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.count_distinct("dest_path").alias("n_paths"),
            F.sort_array(F.collect_set("dest_path")).alias("paths"),
        )
        .filter(F.col("n_paths") >= 2)
    )


def saved_bytes_per_search(valid: DataFrame, ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Per valid search: saves and their bytes, and the files (and bytes) it
    still holds after overwrites."""
    saves = (
        ledger.filter(F.col("outcome") == "saved")
        .groupBy("query_id")
        .agg(_count().alias("saves"), F.sum(F.coalesce("n_bytes", F.lit(0))).alias("bytes_saved"))
    )
    kept = files.groupBy("query_id").agg(_count().alias("files_kept"), F.sum("n_bytes").alias("bytes_kept"))
    return (
        valid.select("query_id")
        .join(saves, "query_id", "left")
        .join(kept, "query_id", "left")
        .select("query_id", _zero("saves"), _zero("bytes_saved"), _zero("files_kept"), _zero("bytes_kept"))
    )


def request_counts(valid: DataFrame, pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per valid search: page, metadata (one per hit) and file requests, and
    how many metadata requests one per distinct dataset would need."""
    page_requests = pages.groupBy("query_id").agg(_count().alias("page_requests"))
    asked = F.col("metadata_state").isin(METADATA_REQUESTED_STATES)
    per_search = ledger.groupBy("query_id").agg(
        F.count_if(asked).alias("metadata_requests"),
        F.count_distinct(F.when(asked, F.col("dataset_persistent_id"))).alias("distinct_datasets"),
        F.count_if(F.col("outcome").isin(FETCHED_OUTCOMES)).alias("file_requests"),
    )
    out = (
        valid.select("query_id")
        .join(page_requests, "query_id", "left")
        .join(per_search, "query_id", "left")
        .select(
            "query_id",
            _zero("page_requests"),
            _zero("metadata_requests"),
            _zero("distinct_datasets"),
            _zero("file_requests"),
        )
    )
    return out.withColumn(
        "total_requests", F.col("page_requests") + F.col("metadata_requests") + F.col("file_requests")
    )


# ---------------------------------------------------------------- pages

def page_state_counts(pages: DataFrame) -> DataFrame:
    return pages.groupBy("base_url", "page_state").agg(
        _count().alias("n_pages"), F.count_distinct("query_id").alias("n_searches")
    )


def search_completeness(valid: DataFrame, pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Per valid search: the totals the service reported on its first and
    last pages, the hits seen, the pages requested and how paging ended."""
    per_search = pages.groupBy("query_id").agg(
        _count().alias("pages"),
        F.max(F.struct("page_start", "page_state")).alias("_last"),
        F.max(F.when(F.col("total_count").isNotNull(), F.struct("page_start", "total_count"))).alias("_lt"),
        F.max(F.when(F.col("page_start") == 0, F.col("total_count"))).alias("first_total"),
    )
    seen = hits.groupBy("query_id").agg(_count().alias("hits_seen"))
    return (
        valid.select("query_id")
        .join(per_search, "query_id", "left")
        .join(seen, "query_id", "left")
        .select(
            "query_id",
            F.col("first_total").cast("bigint").alias("first_total"),
            F.col("_lt.total_count").cast("bigint").alias("last_total"),
            _zero("hits_seen"),
            _zero("pages"),
            F.col("_last.page_state").alias("ended"),
        )
        .withColumn("gap", F.col("last_total") - F.col("hits_seen"))
    )


def moving_totals(pages: DataFrame) -> DataFrame:
    """Searches whose numeric total changed between pages.

    Pages with a numeric total are consecutive offsets of the paging chain,
    so "the page before" is the row at ``page_start - per_page``: an
    equi-join instead of a window over all pages of a search.
    """
    numeric = pages.filter(F.col("total_count").isNotNull()).select("query_id", "page_start", "per_page", "total_count")
    before = numeric.select(
        "query_id",
        (F.col("page_start") + F.col("per_page")).alias("page_start"),
        F.col("total_count").alias("_prev_total"),
    )
    changes = (
        numeric.join(before, ["query_id", "page_start"])
        .filter(F.col("total_count") != F.col("_prev_total"))
        .groupBy("query_id")
        .agg(F.min("page_start").alias("first_change"))
    )
    stats = numeric.groupBy("query_id").agg(
        F.min("total_count").alias("min_total"),
        F.max("total_count").alias("max_total"),
        F.count_distinct("total_count").alias("n_totals"),
    )
    return stats.filter(F.col("n_totals") >= 2).join(changes, "query_id", "left")


def bad_pages(pages: DataFrame, latest_pages: DataFrame) -> DataFrame:
    """Requested pages the harvest could not use, with the chosen attempt's
    raw status, error and body (all NULL when nothing was recorded)."""
    bad = pages.filter(F.col("page_state").isin(BAD_PAGE_STATES)).select("query_id", "page_start", "page_state")
    raw = latest_pages.select("query_id", "page_start", "http_status", "error", "body")
    return bad.join(raw, ["query_id", "page_start"], "left")


def orphan_pages(page_responses: DataFrame, pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Recorded pages the harvest never requests."""
    per_page = page_responses.groupBy("query_id", "page_start").agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max(F.struct("fetched_at", "http_status")).alias("_last"),
    )
    known = searches.select("query_id").distinct().withColumn("known_search", F.lit(True))
    return (
        per_page.join(pages.select("query_id", "page_start"), ["query_id", "page_start"], "left_anti")
        .join(known, "query_id", "left")
        .select(
            "query_id",
            "page_start",
            "attempts",
            F.col("_last.http_status").alias("last_status"),
            F.coalesce("known_search", F.lit(False)).alias("known_search"),
        )
    )


def late_retries(page_responses: DataFrame) -> DataFrame:
    """Page requests with two or more distinct recorded attempts."""
    agg = page_responses.groupBy("query_id", "page_start").agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.min("fetched_at").alias("first_at"),
        F.max(F.struct("fetched_at", "http_status")).alias("_last"),
    )
    last_status = F.col("_last.http_status")
    return agg.filter(F.col("attempts") >= 2).select(
        "query_id",
        "page_start",
        "attempts",
        "first_at",
        F.col("_last.fetched_at").alias("last_at"),
        ((F.unix_micros(F.col("_last.fetched_at")) - F.unix_micros("first_at")) / 1e6).cast("double").alias("delay_seconds"),
        (last_status.isNotNull() & ~F.coalesce(is_http_failure(last_status), F.lit(False))).alias("recovered"),
    )


# ---------------------------------------------------------------- requests

def missing_responses(
    pages: DataFrame,
    dataset_requests: DataFrame,
    fetch_plan: DataFrame,
    page_responses: DataFrame,
    metadata_responses: DataFrame,
    file_responses: DataFrame,
) -> DataFrame:
    """Needed requests with no recorded row, one row per request and kind."""
    page = pages.select("query_id", "page_start").join(
        page_responses.select("query_id", "page_start"), ["query_id", "page_start"], "left_anti"
    )
    meta = dataset_requests.select("base_url", "dataset_persistent_id").join(
        metadata_responses.select("base_url", "dataset_persistent_id"), ["base_url", "dataset_persistent_id"], "left_anti"
    )
    file = fetch_plan.select("download_url").join(file_responses.select("download_url"), "download_url", "left_anti")
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return (
        page.select(F.lit("page").alias("kind"), "query_id", "page_start", null_s.alias("base_url"),
                    null_s.alias("dataset_persistent_id"), null_s.alias("download_url"))
        .unionByName(meta.select(F.lit("metadata").alias("kind"), null_s.alias("query_id"), null_l.alias("page_start"),
                                 "base_url", "dataset_persistent_id", null_s.alias("download_url")))
        .unionByName(file.select(F.lit("file").alias("kind"), null_s.alias("query_id"), null_l.alias("page_start"),
                                 null_s.alias("base_url"), null_s.alias("dataset_persistent_id"), "download_url"))
    )


def orphan_responses(file_responses: DataFrame, fetch_plan: DataFrame) -> DataFrame:
    """Recorded file responses no current hit asks for."""
    per_url = file_responses.groupBy("download_url").agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max(F.struct("fetched_at", "http_status")).alias("_last"),
    )
    return per_url.join(fetch_plan.select("download_url"), "download_url", "left_anti").select(
        "download_url",
        "attempts",
        F.col("_last.fetched_at").alias("last_at"),
        F.col("_last.http_status").alias("last_status"),
    )


# ---------------------------------------------------------------- traffic

def distinct_attempts(responses: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """One row per recorded attempt (copies share keys and fetched_at).

    Heavy values (bodies, bytes) are reduced to scalars before the
    de-duplicating shuffle.
    """
    return responses.select(*keys, "fetched_at", *[v.alias(k) for k, v in values.items()]).dropDuplicates(
        [*keys, "fetched_at"]
    )


def fetch_attempt_stats(file_responses: DataFrame) -> DataFrame:
    """Per file host: attempts, URLs, failures by class, retried URLs and bytes."""
    attempts = distinct_attempts(
        file_responses,
        ["download_url"],
        {"http_status": F.col("http_status"), "n_bytes": F.length("content").cast("bigint")},
    )
    status = F.col("http_status")
    per_url = attempts.groupBy("download_url").agg(
        _count().alias("_attempts"),
        F.count_if(status.isNull()).alias("_none"),
        F.count_if((status >= 400) & (status <= 499)).alias("_4xx"),
        F.count_if((status >= 500) & (status <= 599)).alias("_5xx"),
        F.sum(F.coalesce("n_bytes", F.lit(0))).alias("_bytes"),
    )
    return (
        per_url.withColumn("host", host_of(F.col("download_url")))
        .groupBy("host")
        .agg(
            F.sum("_attempts").cast("bigint").alias("attempts"),
            _count().alias("urls"),
            F.sum("_none").cast("bigint").alias("no_response"),
            F.sum("_4xx").cast("bigint").alias("client_errors"),
            F.sum("_5xx").cast("bigint").alias("server_errors"),
            F.count_if(F.col("_attempts") >= 2).alias("retried_urls"),
            F.sum("_bytes").cast("bigint").alias("bytes"),
        )
    )


def approx_file_size_quantiles(file_responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per host, approximate p50/p90/p99 of successful download sizes.

    ``percentile_approx`` merges bounded-size sketches map-side; its rank
    error is at most 1/accuracy and every result is a size that occurs.
    """
    attempts = distinct_attempts(
        file_responses,
        ["download_url"],
        {"http_status": F.col("http_status"), "n_bytes": F.length("content").cast("bigint")},
    ).filter((F.col("http_status") == 200) & F.col("n_bytes").isNotNull())
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        attempts.withColumn("host", host_of(F.col("download_url")))
        .groupBy("host")
        .agg(_count().alias("n"), q.alias("_q"))
        .select(
            "host",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def service_attempts(page_responses: DataFrame, metadata_responses: DataFrame, file_responses: DataFrame) -> DataFrame:
    """The three response tables as one table of distinct attempts:
    service, fetched_at, http_status and bytes received."""
    pages = distinct_attempts(
        page_responses,
        ["query_id", "page_start"],
        {"http_status": F.col("http_status"), "bytes": F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")},
    ).select(F.lit("search").alias("service"), "fetched_at", "http_status", "bytes")
    meta = distinct_attempts(
        metadata_responses,
        ["base_url", "dataset_persistent_id"],
        {"http_status": F.col("http_status"), "bytes": F.lit(0).cast("bigint")},
    ).select(F.lit("metadata").alias("service"), "fetched_at", "http_status", "bytes")
    files = distinct_attempts(
        file_responses,
        ["download_url"],
        {"http_status": F.col("http_status"), "bytes": F.coalesce(F.length("content"), F.lit(0)).cast("bigint")},
    ).select(F.lit("file").alias("service"), "fetched_at", "http_status", "bytes")
    return pages.unionByName(meta).unionByName(files)


def daily_responses(page_responses: DataFrame, metadata_responses: DataFrame, file_responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    failed = status.isNull() | is_http_failure(status)
    return (
        service_attempts(page_responses, metadata_responses, file_responses)
        .withColumn("day", utc_day(F.col("fetched_at")))
        .groupBy("service", "day")
        .agg(_count().alias("attempts"), F.count_if(failed).alias("failures"), F.sum("bytes").cast("bigint").alias("bytes"))
    )
