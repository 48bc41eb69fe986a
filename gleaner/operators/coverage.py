"""What the searches of a harvest cover: searches that add nothing to the
others, and files of a catalog that no search leads to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.naming import access_url_expr
from gleaner.operators.catalog import catalog_latest, matches
from gleaner.sources.storage import new_run_folder, write_stage


def redundant_searches(searches: DataFrame, found: DataFrame) -> DataFrame:
    """``query_id, n_urls, dropped``: which searches can be left out, smallest first.

    ``found`` has the ``download_url`` of every hit with its ``query_id``.
    Searches are judged in order of their number of URLs, ties by query_id; one
    is dropped if the searches not dropped so far have all its URLs.

    They need not be visited one by one.  A URL that a later search has too is
    never an obstacle, so a search matters only for the URLs of which it is the
    last holder: it stays once all earlier holders of one such URL are dropped,
    and goes once each such URL has an earlier holder that stays.  Every round
    decides all searches whose earlier holders are known; the first undecided
    one always is, and URLs and holders that are settled leave the table.
    """
    folder = new_run_folder(searches.sparkSession, "redundant_searches")
    held = found.filter(F.col("download_url").isNotNull()).select("query_id", "download_url").distinct()
    sizes = held.groupBy("query_id").agg(F.count("*").alias("n_urls"))
    sizes = searches.select("query_id").join(sizes, "query_id", "left").select("query_id", F.coalesce("n_urls", F.lit(0)).alias("n_urls"))
    sizes = write_stage(sizes, f"{folder}/sizes")
    holders = held.join(sizes, "query_id").select("download_url", F.struct("n_urls", "query_id").alias("holder"))
    last = holders.groupBy("download_url").agg(F.max("holder").alias("last"))
    # One row without an earlier holder stands for the URL itself.
    earlier = F.when(F.col("holder") < F.col("last"), F.col("holder.query_id"))
    open_ = holders.join(last, "download_url").select("download_url", F.col("last.query_id").alias("query_id"), earlier.alias("earlier"))
    open_ = write_stage(open_, f"{folder}/open-0")
    decided = sizes.join(open_, "query_id", "left_anti").select("query_id", F.lit(True).alias("dropped"))
    decided, turn = write_stage(decided, f"{folder}/decided-0"), 0
    while not open_.isEmpty():
        turn += 1
        known = decided.select(F.col("query_id").alias("earlier"), F.col("dropped").alias("gone"))
        seen = open_.join(known, "earlier", "left")
        urls = seen.groupBy("download_url", "query_id").agg(
            F.coalesce(F.bool_or(~F.col("gone")), F.lit(False)).alias("covered"),
            F.count_if(F.col("earlier").isNotNull() & F.col("gone").isNull()).alias("waiting"),
        )
        verdicts = urls.groupBy("query_id").agg(
            F.bool_or(~F.col("covered") & (F.col("waiting") == 0)).alias("needed"), F.bool_and("covered").alias("covered")
        )
        new = verdicts.filter("needed OR covered").select("query_id", F.col("covered").alias("dropped"))
        new = write_stage(new, f"{folder}/decided-{turn}")
        left = seen.filter(F.col("gone").isNull()).select("download_url", "query_id", "earlier")
        settled = urls.filter("covered").select("download_url")
        left = left.join(settled, "download_url", "left_anti").join(new, "query_id", "left_anti")
        open_, decided = write_stage(left, f"{folder}/open-{turn}"), decided.union(new)
    return sizes.join(decided, "query_id")


def missed_files(catalog: DataFrame, hits: DataFrame) -> DataFrame:
    """Current catalog records that the harvest wants but no search returned.

    A record counts as returned if a hit, downloadable or not, has its
    repository and file id, or its download URL.  Empty ids and URLs are
    absent, and an absent one equals nothing.
    """

    def url(file_id: Column) -> Column:
        return access_url_expr(F.nullif("url", F.lit("")), F.col("base_url"), F.nullif(file_id, F.lit("")))

    records = catalog_latest(catalog).filter(matches()).withColumn("download_url", url(F.col("file_id")))
    returned = hits.filter("is_object").select("base_url", "file_id", url(F.col("file_id")).alias("download_url"))
    by_id = returned.filter("file_id <> ''").select("base_url", "file_id").distinct()
    by_url = returned.filter("download_url IS NOT NULL").select("download_url").distinct()
    return records.join(by_id, ["base_url", "file_id"], "left_anti").join(by_url, "download_url", "left_anti")
