"""Replay: recorded responses stand in for requests.

A request's answer is its latest recorded attempt by ``fetched_at``; rows
that share a request and ``fetched_at`` are identical copies, so any of them
will do and copies count once as attempts.  A request without a row, or whose
chosen row has a NULL status, got no response.

The choice is one grouped aggregation per request key: Spark combines
partial maxima map-side before the shuffle, so a request retried many times,
or a search holding a large share of the rows, never gathers its raw rows in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.sources.bodies import store_contents
from gleaner.sources.storage import checkpoint_root

PAGE_KEYS = ["query_id", "page_start"]
METADATA_KEYS = ["base_url", "dataset_persistent_id"]
FILE_KEYS = ["download_url"]


def latest_attempts(responses: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """One row per request key: the ``values`` of its latest attempt, plus
    ``fetched_at``, ``attempts`` (distinct recorded rows) and ``responded``."""
    names = list(values)
    latest = F.max(F.struct(F.col("fetched_at"), *[values[n].alias(n) for n in names])).alias("_latest")
    out = responses.groupBy(*keys).agg(latest, F.count_distinct("fetched_at").alias("attempts"))
    return out.select(
        *keys,
        F.col("_latest.fetched_at").alias("fetched_at"),
        *[F.col(f"_latest.{n}").alias(n) for n in names],
        "attempts",
        F.col("_latest.http_status").isNotNull().alias("responded"),
    )


def latest_page_responses(page_responses: DataFrame) -> DataFrame:
    """Per (query_id, page_start): http_status, body, error of the latest attempt."""
    return latest_attempts(
        page_responses,
        PAGE_KEYS,
        {"http_status": F.col("http_status"), "body": F.col("body"), "error": F.col("error")},
    )


def latest_metadata_responses(metadata_responses: DataFrame) -> DataFrame:
    """Per (base_url, dataset_persistent_id): http_status and error of the latest attempt."""
    return latest_attempts(
        metadata_responses,
        METADATA_KEYS,
        {"http_status": F.col("http_status"), "error": F.col("error")},
    )


def usable_answer(responded: Column | None = None) -> Column:
    """Whether a download gave a file: a response other than HTTP 400-599."""
    return (F.col("responded") if responded is None else responded) & ~F.col("http_status").between(400, 599)


def latest_file_responses(file_responses: DataFrame, with_hash: bool = False) -> DataFrame:
    """Per download_url: http_status, error and content size of the latest attempt.

    The bytes themselves never enter the shuffle: their length (and, with
    ``with_hash``, the SHA-256 of usable answers) is computed in the scan.
    ``n_bytes`` is NULL when the chosen row has no content.
    """
    values = {
        "http_status": F.col("http_status"),
        "error": F.col("error"),
        "n_bytes": F.length("content").cast("bigint"),
    }
    if with_hash:
        values["sha256"] = F.when(usable_answer(F.col("http_status").isNotNull()), F.sha2(F.col("content"), 256))
    return latest_attempts(file_responses, FILE_KEYS, values)


def write_partitions(spark) -> int:
    """Partitions for moving file bytes: at least one per core, explicit so
    that adaptive execution keeps every writer."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


class ReplayTransport:
    """Answers page, metadata and file requests from recorded responses.

    Each method takes a DataFrame of requests and returns it with the
    response columns joined on; requests without a recorded row come back
    with ``responded`` false.
    """

    live = False
    #: How many times the pages of one round a search may be asked for in the next; looking up what is not there costs little.
    page_growth = 1024

    def __init__(self, page_responses: DataFrame, metadata_responses: DataFrame, file_responses: DataFrame):
        self.page_responses = page_responses
        self.metadata_responses = metadata_responses
        self.file_responses = file_responses
        self._latest_pages = None
        self._latest_files = None

    def latest_pages(self) -> DataFrame:
        """The answer to every recorded page request, computed once.

        Paging asks in rounds; the answers are hash-partitioned on the page
        key and checkpointed on first use, so each later round shuffles only
        its requests.
        """
        if self._latest_pages is None:
            checkpoint_root(self.page_responses.sparkSession)
            latest = latest_page_responses(self.page_responses).drop("attempts")
            n = write_partitions(self.page_responses.sparkSession)
            self._latest_pages = latest.repartition(n, *PAGE_KEYS).checkpoint(eager=True)
        return self._latest_pages

    def pages(self, requests: DataFrame) -> DataFrame:
        """``requests`` has query_id and page_start (plus any search columns)."""
        return _answer(requests, self.latest_pages(), PAGE_KEYS)

    def metadata(self, requests: DataFrame) -> DataFrame:
        """``requests`` has base_url and dataset_persistent_id."""
        latest = latest_metadata_responses(self.metadata_responses).drop("attempts")
        return _answer(requests, latest, METADATA_KEYS)

    def files(self, requests: DataFrame) -> DataFrame:
        """``requests`` has download_url; adds the chosen attempt's status,
        error, fetched_at, ``n_bytes`` and, for a usable answer, ``sha256``.

        Length and hash are computed in the scan, once for all requests, so no
        bytes are moved or stored here; ``contents`` adds those that are kept.
        """
        if self._latest_files is None:
            checkpoint_root(self.file_responses.sparkSession)
            latest = latest_file_responses(self.file_responses, with_hash=True).drop("attempts")
            self._latest_files = latest.checkpoint(eager=True)
        return _answer(requests, self._latest_files, FILE_KEYS)

    def contents(self, answered: DataFrame) -> DataFrame:
        """``answered`` (download_url and fetched_at of chosen attempts, among
        other columns) with the recorded bytes as ``content``.

        Only bytes that are asked for leave the scan, and they move once.
        Copies of an attempt are identical, so any one will do.
        """
        attempt = [F.col("download_url").alias("_b_url"), F.col("fetched_at").alias("_b_at")]
        bodies = (
            self.file_responses.select(*attempt, "content")
            .join(answered.select(*attempt), ["_b_url", "_b_at"], "left_semi")
            .groupBy("_b_url", "_b_at")
            .agg(F.any_value("content").alias("content"))
        )
        same = (F.col("download_url") == F.col("_b_url")) & (F.col("fetched_at") == F.col("_b_at"))
        return answered.join(bodies, same).drop("_b_url", "_b_at")

    def stage(self, requests: DataFrame, folder: str) -> DataFrame:
        """The recorded bodies of the usable answers to ``requests``, stored
        under ``folder``; see ``LiveTransport.stage``."""
        answered = self.files(requests).filter(usable_answer()).drop("n_bytes", "sha256")
        n = write_partitions(requests.sparkSession)
        return store_contents(self.contents(answered).repartition(n, F.xxhash64("download_url")), folder)


def _answer(requests: DataFrame, latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = requests.join(latest, list(keys), "left")
    return joined.withColumn("responded", F.coalesce(F.col("responded"), F.lit(False)))
