"""Ready-made jobs over a folder of tables: each applies one operator to the
whole table it is meant for and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import chat, decontaminate, jaccard_join, language, licenses, mixing, periodic, personal_data, quality_classifier, quality_rules, resampling, token_counts, token_store
from gleaner.sources.storage import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and the group of near duplicates it belongs to."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token ids and report them from the files: place, length and checksum."""
    return store_tokens(_table(spark, folder, "documents"))


def store_tokens(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    target = new_run_folder(spark, "token-files")
    token_store.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), target)
    return token_store.stored_documents(spark, target)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fault counts and verdict of every document."""
    found = quality_rules.with_quality(_table(spark, folder, "documents"))
    return found.select("doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = _table(spark, folder, "documents")
    found = mixing.with_copies(docs, mixing.mixing_plan(docs))
    return found.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how its slots differ."""
    found = decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "at", "share", "changed")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and covered licence notices of every document."""
    found = licenses.licenses(_table(spark, folder, "documents"))
    joined = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.first").alias("last_word"),
        joined("places.label").alias("base_labels"),
        joined("places.label", "spans.label").alias("labels"),
        "score",
    )


def _fold(folds: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; a fifth of the ids never serves as training data."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_classifier.train(docs, labels.where(_fold(5) != 0))
    scores = quality_classifier.with_scores(docs, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the ids never serves as training data."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    found = language.with_language(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the known forms, and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    order = F.create_map(*(F.lit(x) for k, kind in enumerate(personal_data.KINDS) for x in (kind, k)))

    def listed(spans):
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("k"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.concat("known", "found")).alias("spans"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a public vocabulary."""
    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.token_counts(_table(spark, folder, "documents"), pieces)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back: turns, learned text and length of each."""
    found = chat.formatted_chats(turns).withColumn("whole", chat.formatted_text(F.col("segments")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.CHAT.unescape(s["text"]))
    read = found.select(
        "conv_id",
        chat.read_turns(F.col("whole")).alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.length("whole").cast("long").alias("formatted_chars"),
        "first_fault",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_fault",
    )


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that look most like the benchmark, drawn by importance, and the weight of all others."""
    return resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most repeats, and digests of all runs and of the text without them."""
    found = periodic.periodic_runs(docs)
    first = F.get("runs", 0)
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    found = found.withColumn("top", F.aggregate("runs", first, lambda top, r: F.when(more(r, top), r).otherwise(top)))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
