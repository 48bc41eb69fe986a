"""Prepare a training corpus from the ``documents`` table.

Each stage works on everything its predecessor kept: drop documents of low
quality, keep one of each group of near duplicates, drop documents that hold
benchmark items, mix the sources to their target weights, and store the mix as
token ids.  Stages hand over Parquet tables, so a stage that has finished is
never computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.decontaminate import without_benchmark
from gleaner.llm.jaccard_join import one_of_each
from gleaner.llm.mixing import mixed
from gleaner.llm.quality_rules import of_good_quality
from gleaner.llm.queries import store_tokens
from gleaner.sources.storage import new_run_folder, write_stage


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return of_good_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return store_tokens(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``; returns what the last one stored, by document."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    target = new_run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, folder), f"{target}/{name.replace(' ', '-')}")
    return docs
