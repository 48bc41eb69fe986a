"""Readers for the harvester's tables with their canonical schemas.

``searches`` is the job input; the three ``*_responses`` tables hold one row
per recorded request attempt (a request with no row got no response);
``catalog_files`` is a flat export of file records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "timestamp": TimestampType(),
}


def schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "searches": schema(
        "query_id string, base_url string, q string, type string, per_page int, out_dir string"
    ),
    "page_responses": schema(
        "query_id string, page_start bigint, fetched_at timestamp, http_status int, body string, error string"
    ),
    "metadata_responses": schema(
        "base_url string, dataset_persistent_id string, fetched_at timestamp, http_status int, error string"
    ),
    "file_responses": schema(
        "download_url string, query_id string, fetched_at timestamp, http_status int, content binary, error string"
    ),
    "catalog_files": schema(
        "file_id string, base_url string, name string, type string, dataset_name string, "
        "dataset_persistent_id string, url string, can_download boolean, size_in_bytes bigint, "
        "published_at timestamp"
    ),
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the canonical columns of table ``name`` in order, cast to their types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the canonical schema of ``name``."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


@dataclass(frozen=True)
class HarvestInputs:
    """The searches to run and the recorded responses that answer them."""

    searches: DataFrame
    page_responses: DataFrame
    metadata_responses: DataFrame
    file_responses: DataFrame

    def transport(self):
        from gleaner.sources.replay import ReplayTransport

        return ReplayTransport(self.page_responses, self.metadata_responses, self.file_responses)


def load_inputs(spark: SparkSession, root: str) -> HarvestInputs:
    """Load the four harvest tables from a folder of Parquet files."""
    return HarvestInputs(
        searches=read_table(spark, root, "searches"),
        page_responses=read_table(spark, root, "page_responses"),
        metadata_responses=read_table(spark, root, "metadata_responses"),
        file_responses=read_table(spark, root, "file_responses"),
    )
