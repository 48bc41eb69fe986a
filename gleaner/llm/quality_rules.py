"""Quality rules: counts of common faults, and a log-likelihood ratio that
tells how much a text resembles trusted prose rather than the raw corpus.

Everything is built from DataFrame functions.  The hashes of all runs of four
characters inside words, and of shorter words, are counted over all documents,
each on its own, so the model grows with the corpus.  Two multinomials follow: one of the trusted
documents, one of the whole corpus.  A document's score is the mean log ratio of
its runs, so length does not matter, and one threshold decides for every
document.

No document has a say in its own score: texts fall into two halves by their
hash, and each half is scored with the counts of the other.  A run that the
other half lacks takes the ratio of those seen there once.

The runs of a text become rows, so Spark compiles all that is done to each.
The ratios stay in a table; only the most frequent ones also go to every task,
which spares most of the join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.columns import free_name, let, window_hashes, words
from gleaner.sources.storage import new_run_folder, write_stage

#: Ratios that every task holds, those of the most frequent n-grams; the others are joined.
FREQUENT = 1 << 16
#: Ratios are whole multiples of one in so many, so sums do not depend on their order.
SCALE = 10_000
#: Documents whose mean log ratio is lower are rejected.
LEAST_RATIO = -0.25
#: Characters in an n-gram.
SIZE = 4
_PIECE = 1 << 18
_SIGN = r"\S"  # all but the six white space characters of ASCII


def _repeated_words(all_words: Column, size: int = 5) -> Column:
    """How many words stand in a window of ``size`` words that occurs twice or more."""

    def count(hashes):
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s):
            same = lambda e, k: F.coalesce(F.get(s, k)["h"] == e["h"], F.lit(False))
            return F.array_sort(F.array_compact(F.transform(s, lambda e, k: F.when(same(e, k - 1) | same(e, k + 1), e["i"]))))

        covered = let(
            let(placed, twice),
            lambda p: F.aggregate(F.transform(p, lambda i, k: F.least(F.lit(size), F.coalesce(i - F.get(p, k - 1), F.lit(size)))), F.lit(0), lambda a, x: a + x),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)

    return let(window_hashes(all_words, size), count)


def fault_counts(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    return let(words(text), counts)


def failed(counts: Column) -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def plain_prose(text: Column) -> Column:
    """The default trusted target: at least 200 characters, and at most one in 200 other than letters, digits, white space and the usual marks of prose."""
    unusual = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]"))
    return F.coalesce((F.length(text) >= 200) & (200 * unusual <= F.length(text)), F.lit(False))


def _pieces(text: Column) -> Column:
    """The text in pieces that end with a word, so that a long one is never taken apart at once."""
    text = F.coalesce(text, F.lit(""))
    cut = F.regexp_extract_all(text, F.lit(f"(?s)(.{{1,{_PIECE}}}{_SIGN}*)"), F.lit(1))
    return F.when(F.length(text) <= _PIECE, F.array(text)).otherwise(cut)


def ngrams(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` and ``gram``, the hash of a run of ``SIZE`` characters inside a word, or of a shorter word: a row for each in the texts of ``docs``."""
    runs = f"(?=({_SIGN * SIZE}|(?<!{_SIGN}){_SIGN}{{1,{SIZE - 1}}}(?!{_SIGN})))"
    pieces = docs.select(*columns, F.explode(_pieces(F.col("text"))).alias("piece"))
    kept = [c for c in pieces.columns if c != "piece"]
    found = pieces.select(*kept, F.explode(F.regexp_extract_all("piece", F.lit(runs), F.lit(1))).alias("run"))
    return found.select(*kept, F.xxhash64("run").alias("gram"))


def half(text: Column) -> Column:
    """0 or 1, equal for equal texts."""
    return F.xxhash64(text).bitwiseAND(F.lit(1))


def log_ratios(docs: DataFrame, trusted: Column, folder: str) -> DataFrame:
    """``gram, n, ratios`` of each n-gram: how often it occurs, and for the
    documents of each half log(share in trusted documents / share in all
    documents) of the other half, times ``SCALE``.

    The shares are add-one smoothed.  If the other half has no trusted document, the ratio is 0.
    """
    grams = ngrams(docs, half(F.col("text")).alias("half"), trusted.alias("t"))
    counted = lambda h: (F.count_if(F.col("half") == h).alias(f"n{h}"), F.count_if((F.col("half") == h) & F.col("t")).alias(f"t{h}"))
    counts = write_stage(grams.groupBy("gram").agg(*counted(0), *counted(1)), f"{folder}/counts")
    sums = [f(c).alias(f"{name}_{c}") for c in ("n0", "t0", "n1", "t1") for name, f in (("all", F.sum), ("once", lambda x: F.count_if(F.col(x) == 1)))]
    total = counts.agg(F.count("*").alias("kinds"), *sums).first()

    def ratio(h):
        if not total[f"all_t{h}"]:
            return F.lit(0).cast("long")
        share = lambda c: F.log((F.col(f"{c}{h}") + 1) / F.lit(float(total[f"all_{c}{h}"] + total.kinds)))
        rate = lambda c: math.log((total[f"once_{c}{h}"] + 1) / (total[f"all_{c}{h}"] + total.kinds))
        new = round(SCALE * min(0.0, rate("t") - rate("n")))
        return F.when(F.col(f"n{h}") == 0, new).otherwise(F.round((share("t") - share("n")) * SCALE)).cast("long")

    return counts.select("gram", (F.col("n0") + F.col("n1")).alias("n"), F.array(ratio(1), ratio(0)).alias("ratios"))


def mean_ratios(docs: DataFrame, trusted: Column) -> DataFrame:
    """``text_hash, mean``: the mean log ratio of the n-grams of each different text that has any."""
    folder = new_run_folder(docs.sparkSession, "quality")
    ratios = write_stage(log_ratios(docs, trusted, folder), f"{folder}/ratios")
    of_half = lambda text_half: F.get("ratios", text_half.cast("int"))
    top = ratios.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram", *(of_half(F.lit(h)).alias(f"ratio{h}") for h in (0, 1)))
    grams = ngrams(docs, F.xxhash64("text").alias("text_hash"), half(F.col("text")).alias("half")).join(F.broadcast(top), "gram", "left")
    ratio = F.when(F.col("half") == 0, F.col("ratio0")).otherwise(F.col("ratio1"))
    rest = F.when(F.col("ratio0").isNull(), F.col("gram")).alias("rest")
    # Equal texts have equal n-grams, so sums over all copies divide to the mean of one.
    parts = write_stage(grams.groupBy("text_hash", "half", rest).agg(F.sum(ratio).alias("total"), F.count("*").alias("size")), f"{folder}/parts")
    rare = parts.join(ratios.select(F.col("gram").alias("rest"), "ratios"), "rest").select("text_hash", (of_half(F.col("half")) * F.col("size")).alias("total"), "size")
    sums = parts.where("rest IS NULL").select("text_hash", "total", "size").union(rare).groupBy("text_hash").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    return sums.select("text_hash", (F.col("total") / F.col("size") / SCALE).alias("mean"))


def judged(docs: DataFrame, column: str, trusted: Column | None = None) -> DataFrame:
    """``docs`` with a struct in the new column ``column``: the fault counts, ``base_failed``, ``log_ratio`` and ``kept``."""
    trusted = plain_prose(F.col("text")) if trusted is None else F.coalesce(trusted, F.lit(False))
    key, mean, counts = (free_name(docs, name) for name in ("text_hash", "mean", "counts"))
    means = mean_ratios(docs, trusted).select(F.col("text_hash").alias(key), F.col("mean").alias(mean))
    scored = docs.select("*", F.xxhash64("text").alias(key), fault_counts(F.col("text")).alias(counts)).join(means, key, "left")
    c = F.col(counts)
    ratio = F.when(~failed(c), F.col(mean))
    kept = F.coalesce(ratio >= LEAST_RATIO, F.lit(False))
    quality = F.struct(f"{counts}.*", failed(c).alias("base_failed"), ratio.alias("log_ratio"), kept.alias("kept"))
    return scored.select(*(F.col(f"`{name}`") for name in docs.columns), quality.alias(column))


def with_quality(docs: DataFrame, trusted: Column | None = None) -> DataFrame:
    """``docs`` with a struct column ``quality``: the fault counts, ``base_failed``, ``log_ratio`` and ``kept``.

    ``trusted`` marks the documents of the target distribution.  A null or
    empty text fails; if no document is trusted, the ratio is 0 and only the
    counts decide.  A column named ``quality`` is replaced; all others stay.
    """
    name = free_name(docs, "quality")
    return judged(docs, name, trusted).drop(*(["quality"] if name != "quality" else [])).withColumnRenamed(name, "quality")


def of_good_quality(docs: DataFrame, trusted: Column | None = None) -> DataFrame:
    """The documents that ``with_quality`` keeps, with the columns of ``docs``."""
    name = free_name(docs, "quality")
    return judged(docs, name, trusted).where(F.col(name)["kept"]).drop(name)
