"""Hourly response counts per service and status class, kept current while
responses stream in.

Windows are by ``fetched_at`` (event time), not by arrival.  A late row is
still counted: there is no watermark, because the result must count every
row however late it arrives.  Copies of one attempt (same request and
``fetched_at``) count once: a streaming de-duplication on the attempt key
keeps that key set in the state store, which is the price of exact counts
without a lateness bound; the RocksDB state store keeps it on local disk
with checkpoints in shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.http import status_class, utc_hour
from gleaner.sources.storage import read_stage, write_stage
from gleaner.streaming.sources import read_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk instead of the JVM heap,
    unless the session already chose a provider."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def attempt_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three response streams as one: service, an attempt key, fetched_at
    and http_status."""
    sep = F.lit("\u0000")
    pages = read_stream(spark, root, "page_responses", max_files_per_trigger).select(
        F.lit("search").alias("service"),
        F.concat_ws("\u0000", "query_id", F.col("page_start").cast("string")).alias("request"),
        "fetched_at",
        "http_status",
    )
    meta = read_stream(spark, root, "metadata_responses", max_files_per_trigger).select(
        F.lit("metadata").alias("service"),
        F.concat("base_url", sep, "dataset_persistent_id").alias("request"),
        "fetched_at",
        "http_status",
    )
    files = read_stream(spark, root, "file_responses", max_files_per_trigger).select(
        F.lit("file").alias("service"), F.col("download_url").alias("request"), "fetched_at", "http_status"
    )
    return pages.unionByName(meta).unionByName(files)


def hourly_counts(attempts: DataFrame) -> DataFrame:
    """Distinct attempts per (service, UTC hour, status class)."""
    return (
        attempts.dropDuplicates(["service", "request", "fetched_at"])
        .groupBy(
            "service",
            utc_hour(F.col("fetched_at")).alias("hour"),
            status_class(F.col("http_status")).alias("status_class"),
        )
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def run_hourly_responses(
    spark: SparkSession, root: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every response file available under ``root`` and return the
    hourly table; the stream's checkpoint at ``location`` lets a later run
    continue with files that arrive afterwards."""
    use_rocksdb_state(spark)
    table = os.path.join(location, "hourly")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small) table each batch; each
        # becomes a new committed version, and readers see the latest.
        write_stage(batch, table)

    query = (
        hourly_counts(attempt_stream(spark, root, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(location, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stage(spark, table)
