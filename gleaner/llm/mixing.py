"""Mix sources to target weights by entropy balancing.

Among all ways to weight documents so that each source reaches its target
number of words, entropy balancing takes the one closest to the corpus as it
is.  Its weights are ``exp(multiplier of the document's source)``; the
multipliers minimise a convex dual, found with Newton steps whose sums run
over all documents on the cluster.  Rates then become whole copies: each
document gets the whole part, and a cut on a hash of the document decides who
gets one more, placed so that the words taken meet the target.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.columns import free_name
from gleaner.sources.storage import new_run_folder, write_stage

MOST_COPIES = 3
_BINS = 4096
#: A plan for no more sources than this is sent to every task, which saves a shuffle of the texts.
_FEW_SOURCES = 20_000
#: Beyond it, the documents of one source are joined in this many parts, since a source may hold much of the corpus.
_PARTS = 256
_PLAN = "source string, source_size long, target double, whole long, cut long"


def text_size(text: Column) -> Column:
    """Words in a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column) -> Column:
    """A number below ``_BINS`` squared that depends on the document alone."""
    return F.xxhash64(doc_id, text).bitwiseAND(F.lit(_BINS * _BINS - 1))


def weighted_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1)) -> dict[str | None, float]:
    """Share the total size by weight; sources in code point order, null last, take the weights in turn.

    No source gets more than ``MOST_COPIES`` times its size; what is above is
    shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    rest, open_ = float(sum(sizes.values())), set(order)
    while open_:
        share = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > MOST_COPIES * sizes[s]}
        if not full:
            return {s: targets.get(s, share * weight[s]) for s in order}
        for s in full:
            targets[s] = float(MOST_COPIES * sizes[s])
            rest -= targets[s]
        open_ -= full
    return targets


def balance(documents: DataFrame, targets: Mapping[str | None, float]) -> dict[str | None, float]:
    """Multiplier of each source in the tilted weights; ``documents`` has ``source`` and ``size``.

    Each step sums the tilted sizes over all documents; the dual's Hessian is
    diagonal, since a document counts for one source.
    """
    spark = documents.sparkSession
    found = {s: 0.0 for s, t in targets.items() if t > 0}
    for _ in range(60):
        current = spark.createDataFrame(list(found.items()), "of string, multiplier double")
        tilted = documents.join(current, F.col("source").eqNullSafe(F.col("of")))
        sums = {r["of"]: r["s"] for r in tilted.groupBy("of").agg(F.sum(F.col("size") * F.exp("multiplier")).alias("s")).collect()}
        steps = {s: targets[s] / sums[s] - 1 for s in found}
        found = {s: found[s] + steps[s] for s in found}
        if all(abs(x) < 1e-9 for x in steps.values()):
            break
    return found


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """One row for each source: its size and target in words, the whole copies
    of each document, and the draw below which a document gets one more.

    The driver holds a few numbers for each source, never for each document.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col("source").cast("string").alias("source"), text_size(F.col("text")).alias("size"), draw(F.col("doc_id"), F.col("text")).alias("draw"))
    narrow = write_stage(narrow, f"{new_run_folder(spark, 'mixing')}/sizes")
    sizes = {r["source"]: r["s"] for r in narrow.groupBy("source").agg(F.sum("size").alias("s")).collect()}
    targets = weighted_targets(sizes, weights)
    multipliers = balance(narrow.where("size > 0"), targets)
    rates = {s: math.exp(m) for s, m in multipliers.items()}
    whole = {s: math.floor(r + 1e-6) for s, r in rates.items()}
    missing = {s: targets[s] - whole[s] * sizes[s] for s in rates}
    cut = dict.fromkeys(rates, _BINS * _BINS)

    def running(sources, width):
        """Sizes by bin of the draw from each source's start on, with running totals."""
        start = spark.createDataFrame([(s, cut[s] if width == 1 else 0, missing[s]) for s in sources], "of string, start long, missing double")
        binned = narrow.join(start, F.col("source").eqNullSafe(F.col("of"))).withColumn("bin", F.floor((F.col("draw") - F.col("start")) / width))
        binned = binned.where((F.col("bin") >= 0) & (F.col("bin") < _BINS)).groupBy("of", "missing", "bin").agg(F.sum("size").alias("s"))
        return binned.selectExpr("of", "missing", "bin", "s", "sum(s) over (partition by of order by bin) as upto")

    # The bin in which the target is met, then the draw inside it.
    met = running(rates, _BINS).where("upto > missing").groupBy("of").agg(F.min(F.struct("bin", (F.col("upto") - F.col("s")).alias("before"))).alias("m")).collect()
    for r in met:
        cut[r["of"]] = r["m"]["bin"] * _BINS
        missing[r["of"]] -= r["m"]["before"]
    for r in running([r["of"] for r in met], 1).where("upto - s / 2 <= missing").groupBy("of").agg(F.max("bin").alias("bin")).collect():
        cut[r["of"]] += r["bin"] + 1
    rows = [(s, sizes[s], targets[s], whole.get(s, 0), cut.get(s, 0)) for s in sizes]
    plan = spark.createDataFrame(rows, _PLAN)
    return plan


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with a struct ``mix``: ``size, source_size, target, copies``.

    A column named ``mix`` is replaced; all others stay.
    """
    own, part = free_name(docs, "plan"), free_name(docs, "part")
    same = docs["source"].cast("string").eqNullSafe(F.col(own)["source"])
    if plan.count() <= _FEW_SOURCES:
        joined = docs.join(F.broadcast(plan.select(F.struct("*").alias(own))), same)
    else:
        parts = plan.select(F.struct("*").alias(own), F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias(part))
        joined = docs.join(parts, same & (F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(_PARTS)) == F.col(part))).drop(part)
    p = F.col(own)
    copies = F.least(p["whole"] + (draw(F.col("doc_id"), F.col("text")) < p["cut"]).cast("long"), F.lit(MOST_COPIES))
    mix = F.struct(text_size(F.col("text")).alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), copies.alias("copies"))
    return joined.withColumn("mix", mix).drop(own)


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mix itself: every document as often as its copies say, with the columns of ``docs``.

    Documents of sources without words are left out.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    times = F.expr("CASE WHEN mix.copies > 0 THEN sequence(1L, mix.copies) END")
    return with_copies(rows, mixing_plan(docs, weights)).select("row", F.explode(times)).select("row.*")
