"""Validation of the search table before harvesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Page size the search service uses when a search does not set one.
DEFAULT_PER_PAGE = 50


def per_page_used() -> F.Column:
    return F.coalesce(F.col("per_page"), F.lit(DEFAULT_PER_PAGE)).cast("int")


def validate_searches(searches: DataFrame) -> DataFrame:
    """One row per search with ``per_page_used``, ``valid``, ``reason`` and
    ``shared_out_dir``.

    A search is invalid when its page size is below 1.  ``shared_out_dir``
    flags searches whose folder, ignoring one trailing ``/``, is also another
    search's folder: their files can overwrite each other.  Sharing is found by
    counting searches per folder (an aggregate, not a pairing of searches).
    """
    folder = F.regexp_replace(F.col("out_dir"), r"/\z", "")
    with_folder = searches.withColumn("_folder", folder)
    per_folder = with_folder.groupBy("_folder").agg(F.count(F.lit(1)).alias("_n_same_folder"))
    return (
        with_folder.join(per_folder, "_folder", "left")
        .select(
            "query_id",
            per_page_used().alias("per_page_used"),
            (per_page_used() >= 1).alias("valid"),
            F.when(per_page_used() < 1, F.lit("bad_per_page")).alias("reason"),
            (F.coalesce(F.col("_n_same_folder"), F.lit(1)) > 1).alias("shared_out_dir"),
        )
    )


def valid_searches(searches: DataFrame) -> DataFrame:
    """Searches that can run, with ``per_page`` resolved to the page size used."""
    return searches.withColumn("per_page", per_page_used()).filter(F.col("per_page") >= 1)


def rejected_searches(searches: DataFrame) -> DataFrame:
    """Quarantine of searches that cannot run, with the reason."""
    return (
        searches.filter(per_page_used() < 1)
        .withColumn("reason", F.lit("bad_per_page"))
    )
