"""Dataset-metadata checks: one lookup per distinct (repository, dataset).

The client asks once per hit, but every hit of one dataset gets the same
answer, so the requests are the distinct (base_url, dataset_persistent_id)
pairs and the answers are joined back to the hits.  Repeated datasets are
collapsed by a grouped aggregation (combined map-side), so a dataset shared
by a large share of hits never ships its hits to one task before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.states import metadata_state_expr
from gleaner.operators.keys import salted_lookup
from gleaner.sources.replay import METADATA_KEYS

CHECK_COLUMNS = ["metadata_state", "meta_status"]


def metadata_requesters(hits: DataFrame) -> DataFrame:
    """Hits that send a metadata request: downloadable objects with a dataset id."""
    return hits.filter(
        F.col("is_object") & F.col("can_download") & F.col("dataset_persistent_id").isNotNull()
    )


def dataset_requests(hits: DataFrame) -> DataFrame:
    """The distinct metadata requests with how many hits and searches wait on each."""
    return metadata_requesters(hits).groupBy(*METADATA_KEYS).agg(
        F.count(F.lit(1)).alias("n_hits"), F.count_distinct("query_id").alias("n_searches")
    )


def check_metadata(hits: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``metadata_state`` and ``meta_status`` to every hit.

    ``answers`` has one row per (base_url, dataset_persistent_id) with
    ``responded`` and ``http_status`` (a transport's ``metadata`` output);
    pairs without a row got no response.
    """
    asked = F.col("is_object") & F.col("can_download") & F.col("dataset_persistent_id").isNotNull()
    answers = answers.select(
        *METADATA_KEYS, F.col("responded").alias("_meta_responded"), F.col("http_status").alias("_meta_status")
    )
    joined = salted_lookup(hits, answers, METADATA_KEYS, asked)
    state = metadata_state_expr(
        F.col("is_object"),
        F.col("can_download"),
        F.col("dataset_persistent_id"),
        F.col("_meta_responded"),
        F.col("_meta_status"),
    )
    return (
        joined.withColumn("metadata_state", state)
        .withColumn("meta_status", F.when(asked, F.col("_meta_status")))
        .drop("_meta_responded", "_meta_status")
    )


def metadata_answers(hits: DataFrame, transport) -> DataFrame:
    """Send (or replay) one request per distinct dataset of the requesting hits."""
    requests = metadata_requesters(hits).select(*METADATA_KEYS).distinct()
    return transport.metadata(requests)
