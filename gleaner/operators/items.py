"""Search hits: explode kept pages into hits, normalise loose JSON fields,
and derive each hit's download gate, URL, stored name and path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.json import json_string, json_text, truthy, truthy_text
from gleaner.functions.naming import access_url_expr, dest_path_expr, file_name_expr, unsafe_name_expr
from gleaner.operators.pages import requested_pages

HIT_KEYS = ["query_id", "page_start", "pos"]
# Fields of a hit that are read.
ITEM_FIELDS = [
    "name",
    "dataset_name",
    "dataset_persistent_id",
    "file_id",
    "url",
    "canDownloadFile",
    "dataset_citation",
    "md5",
    "size_in_bytes",
]
HIT_COLUMNS = [
    "query_id",
    "page_start",
    "pos",
    "is_object",
    "name",
    "dataset_name",
    "dataset_persistent_id",
    "file_id",
    "url",
    "can_download",
    "base_url",
    "out_dir",
]


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per hit of the kept pages (``kept`` true), normalised.

    ``pos`` is the 0-based index in the page; repeated hits stay repeated.
    A hit that is not a JSON object has every field NULL and cannot be
    downloaded.  Text fields keep their bytes as sent.  ``name`` and
    ``dataset_name`` are the value as text (NULL when absent or null);
    ``file_id``, ``url`` and ``dataset_persistent_id`` are NULL when falsy;
    ``can_download`` is the truthiness of ``canDownloadFile``.
    ``citation``, ``reported_md5`` and ``reported_size`` are what the service says
    of the file, NULL unless strings and a size written in digits only.
    """
    hits = pages.filter(F.col("kept")).select(
        "query_id", "page_start", "base_url", "out_dir", F.posexplode("items").alias("pos", "_hit")
    )
    # All fields are taken out at once; a hit that is not an object has none.
    fields = F.try_variant_get("_hit", "$", f"struct<{', '.join(f'{key}: variant' for key in ITEM_FIELDS)}>")

    def field(key: str):
        return F.col(f"_fields.{key}")

    def as_text(key: str):
        return F.try_variant_get(field(key), "$", "string")

    return hits.withColumn("_fields", fields).select(
        "query_id",
        "page_start",
        F.col("pos").cast("int").alias("pos"),
        F.col("_fields").isNotNull().alias("is_object"),
        as_text("name").alias("name"),
        as_text("dataset_name").alias("dataset_name"),
        truthy_text(field("dataset_persistent_id")).alias("dataset_persistent_id"),
        truthy_text(field("file_id")).alias("file_id"),
        truthy_text(field("url")).alias("url"),
        truthy(field("canDownloadFile")).alias("can_download"),
        "base_url",
        "out_dir",
        json_string(field("dataset_citation")).alias("citation"),
        json_string(field("md5")).alias("reported_md5"),
        F.when(json_text(field("size_in_bytes")).rlike("^[0-9]+$"), F.try_variant_get(field("size_in_bytes"), "$", "bigint")).alias("reported_size"),
    )


def explode_items(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Every hit of every search's kept pages, normalised (see ``explode_pages``)."""
    return explode_pages(requested_pages(searches, page_responses))


def with_download_fields(hits: DataFrame) -> DataFrame:
    """Add ``downloadable``, ``download_url``, ``file_name``, ``dest_path`` and
    ``unsafe``; the last four are NULL for hits that may not be downloaded."""
    gate = F.col("is_object") & F.col("can_download")
    url = access_url_expr(F.col("url"), F.col("base_url"), F.col("file_id"))
    name = file_name_expr(F.col("file_id"), F.col("name"))
    return (
        hits.withColumn("downloadable", gate)
        .withColumn("download_url", F.when(gate, url))
        .withColumn("file_name", F.when(gate, name))
        .withColumn("dest_path", F.when(gate, dest_path_expr(F.col("out_dir"), F.col("file_name"))))
        .withColumn("unsafe", F.when(gate, unsafe_name_expr(F.col("file_name"))))
    )


def filter_downloadable(hits: DataFrame) -> DataFrame:
    """Object hits with ``downloadable`` = their permission flag."""
    return hits.filter(F.col("is_object")).select(*HIT_KEYS, F.col("can_download").alias("downloadable"))


def resolve_urls(hits: DataFrame) -> DataFrame:
    """Download URL of each downloadable hit: its url, else the access URL
    for its file id, else NULL (``has_locator`` false)."""
    return (
        with_download_fields(hits)
        .filter(F.col("downloadable"))
        .select(*HIT_KEYS, "download_url", F.col("download_url").isNotNull().alias("has_locator"))
    )


def name_files(hits: DataFrame) -> DataFrame:
    """Stored name and destination path of each downloadable hit, and whether
    the name would leave the search's folder."""
    return (
        with_download_fields(hits)
        .filter(F.col("downloadable"))
        .select(*HIT_KEYS, "file_name", "dest_path", "unsafe")
    )


def unsafe_names(hits: DataFrame) -> DataFrame:
    """Downloadable hits whose stored name would escape the search's folder."""
    return (
        with_download_fields(hits)
        .filter(F.col("downloadable") & F.col("unsafe"))
        .select(*HIT_KEYS, "name", "file_id", "file_name", "out_dir")
    )
