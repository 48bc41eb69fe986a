"""Jobs over the recorded responses themselves: load, failures, retries and
sizes per service and host, for capacity and politeness planning."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gleaner.operators import reports
from gleaner.queries.shape import shaped
from gleaner.sources.tables import read_table


def fetch_attempt_stats(spark: SparkSession, root: str):
    """Per file host: attempts, URLs, failures, retried URLs and bytes."""
    return shaped(
        reports.fetch_attempt_stats(read_table(spark, root, "file_responses")),
        "host string, attempts bigint, urls bigint, no_response bigint, client_errors bigint, "
        "server_errors bigint, retried_urls bigint, bytes bigint",
    )


def daily_responses(spark: SparkSession, root: str):
    """Per service and UTC day: attempts, failures and bytes received."""
    return shaped(
        reports.daily_responses(
            read_table(spark, root, "page_responses"),
            read_table(spark, root, "metadata_responses"),
            read_table(spark, root, "file_responses"),
        ),
        "service string, day date, attempts bigint, failures bigint, bytes bigint",
    )


def approx_file_size_quantiles(spark: SparkSession, root: str):
    """Per host, approximate median and tail sizes of successful downloads."""
    return shaped(
        reports.approx_file_size_quantiles(read_table(spark, root, "file_responses")),
        "host string, n bigint, p50 bigint, p90 bigint, p99 bigint",
    )


# Reference SQL (DuckDB dialect) over the tables registered as views of their
# own names, stating what the jobs above return.
FETCH_ATTEMPT_STATS_SQL = """
WITH attempts AS (
  SELECT DISTINCT ON (download_url, fetched_at) download_url, fetched_at, http_status, octet_length(content) AS n
  FROM file_responses
), per_url AS (
  SELECT regexp_extract(download_url, '://([^/?]*)', 1) AS host, download_url, count(*) AS a,
         count(*) FILTER (WHERE http_status IS NULL) AS none,
         count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS c4,
         count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS c5,
         sum(coalesce(n, 0)) AS b
  FROM attempts GROUP BY download_url
)
SELECT host, sum(a)::BIGINT AS attempts, count(*) AS urls, sum(none)::BIGINT AS no_response,
       sum(c4)::BIGINT AS client_errors, sum(c5)::BIGINT AS server_errors,
       count(*) FILTER (WHERE a >= 2) AS retried_urls, sum(b)::BIGINT AS bytes
FROM per_url GROUP BY host
"""

DAILY_RESPONSES_SQL = """
WITH attempts AS (
  SELECT 'search' AS service, fetched_at, http_status, coalesce(octet_length(encode(body)), 0) AS bytes
  FROM (SELECT DISTINCT ON (query_id, page_start, fetched_at) * FROM page_responses)
  UNION ALL
  SELECT 'metadata', fetched_at, http_status, 0
  FROM (SELECT DISTINCT ON (base_url, dataset_persistent_id, fetched_at) * FROM metadata_responses)
  UNION ALL
  SELECT 'file', fetched_at, http_status, coalesce(octet_length(content), 0)
  FROM (SELECT DISTINCT ON (download_url, fetched_at) * FROM file_responses)
)
SELECT service, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE http_status IS NULL OR http_status BETWEEN 400 AND 599) AS failures,
       sum(bytes)::BIGINT AS bytes
FROM attempts GROUP BY ALL
"""
