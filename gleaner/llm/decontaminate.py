"""Find documents that hold benchmark items, also with numbers, names or
units exchanged and with words added, left out or replaced.

Everything is built from DataFrame functions.  Numbers, units after a number
and capitalised words inside a sentence become typed slots; what remains is
the template.  Windows of eight words are hashed twice, as they stand and as
template, and joined with the windows of the benchmark; a fixed-size filter of
the benchmark's hashes keeps all other windows out of the join.  Windows of one
item that lie at nearby offsets in a document form one place, so a changed word
does not part them.  There the slots are compared: each value of the item must
always stand for the same value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.columns import constant_array, free_name, let, window_hashes
from gleaner.sources.storage import new_run_folder, write_stage

WINDOW = 8
#: The filter of benchmark windows grows with their number, so it lets few others through whatever the benchmark's size.
BITS_PER_WINDOW, LEAST_FILTER_BITS = 32, 1 << 20
#: Units of measure and currencies that form a slot after a number.
UNITS = "mm|cm|m|km|in|ft|mi|mg|g|kg|t|lb|oz|ml|l|s|min|h|ms|hours?|days?|weeks?|years?|minutes?|seconds?|miles?|met(?:er|re)s?|litres?|liters?|dollars?|euros?|cents?|percent|kb|mb|gb|w|kw|v|hz"
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _slotted(text: Column) -> Column:
    """The text with a sign before each slot value: ``#`` numbers, ``~`` units, ``@`` names."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\p{Z}#~@]+", " ")
    text = F.regexp_replace(text, rf"({UNSPACED})", " $1 ")
    text = F.regexp_replace(text, rf"(\p{{N}}(?:[\p{{N}}.,]*\p{{N}})?)(?:\s?((?i:{UNITS}))\b)", " #$1 ~$2 ")
    text = F.regexp_replace(text, r"(?<![#\p{N}.,])(\p{N}(?:[\p{N}.,]*\p{N})?)", " #$1 ")
    return F.regexp_replace(text, r"(?<=[\p{Ll},;] )(\p{Lu}\p{L}*)", "@$1")


def _split(slotted: Column) -> Column:
    return F.filter(F.split(F.lower(slotted), r"[^\p{L}\p{N}#~@]+"), lambda w: ~w.isin("", "#", "~", "@"))


def template(values: Column) -> Column:
    """The words with every slot value replaced by its type."""
    return F.transform(values, lambda w: F.when(w < "a", F.when(w.startswith("#"), "#").when(w.startswith("@"), "@").otherwise(w)).when(w.startswith("~"), "~").otherwise(w))


def literal(values: Column) -> Column:
    """The words without the signs of slots."""
    return F.transform(values, lambda w: F.ltrim(w, F.lit("#~@")))


def _bits(h: Column, n_bits: int) -> list[Column]:
    return [F.shiftrightunsigned(h, s).bitwiseAND(F.lit(n_bits - 1)) for s in (0, 32)]


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, item_key, item_size, item_at, span, hash, exact, item_values`` of the windows of every item.

    An item of fewer than eight words is one window of its own length.
    Windows as they stand are ``exact``; a template needs at least half its words outside slots.
    """
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_key"), _split(_slotted(F.col("text"))).alias("v")).where(F.size("v") > 0).distinct()
    items = items.withColumn("item_size", F.size("v")).withColumn("span", F.least("item_size", F.lit(WINDOW)))

    def hashed(words):
        whole = F.array(_short_hash(words))
        return F.when(F.col("item_size") < WINDOW, whole).otherwise(_window_hashes(words))

    both = F.arrays_zip(let(literal(F.col("v")), hashed).alias("exact"), let(template(F.col("v")), hashed).alias("loose"))
    rows = items.withColumn("h", both).select("item_id", "item_key", "item_size", "span", "v", F.posexplode("h").alias("item_at", "h"))
    rows = rows.withColumn("item_values", F.slice("v", F.col("item_at") + 1, F.col("span"))).drop("v")
    slots = F.size(F.filter("item_values", lambda w: w.rlike("^[#~@]")))
    usable = (slots > 0) & (slots * 2 <= WINDOW) & (F.col("item_size") >= WINDOW)
    kinds = F.array(F.struct(F.col("h.exact").alias("hash"), F.lit(True).alias("exact")), F.when(usable, F.struct(F.col("h.loose").alias("hash"), F.lit(False).alias("exact"))))
    return rows.select("item_id", "item_key", "item_size", "span", "item_at", "item_values", F.inline(F.array_compact(kinds)))


def _window_hashes(words: Column) -> Column:
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: window_hashes(hashes, WINDOW))


def _short_hash(words: Column) -> Column:
    """A hash of a whole list of words."""
    return F.xxhash64(F.array_join(words, " "))


def _place_size(starts: Column, span: Column) -> Column:
    """How many words the windows of ``span`` words at ``starts`` cover together."""
    steps = let(F.array_sort(starts), lambda s: F.transform(s, lambda x, i: F.when(i == 0, span).otherwise(F.least(span, x - F.get(s, i - 1)))))
    return F.aggregate(steps, F.lit(0), lambda a, x: a + x)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold at least half the words of an item in one place.

    Returns ``doc_id, text_key, item_id, at`` (word where the item starts),
    ``share`` of its words found in windows, ``changed`` (slot values that
    differ) once for each document, item and place.  Items of fewer than eight
    words are found where all their words stand in a row; null texts hold
    nothing; repeated documents or items give one row.
    """
    folder = new_run_folder(docs.sparkSession, "benchmark")
    windows = write_stage(_benchmark_windows(benchmark), f"{folder}/windows")
    short = sorted(r["span"] for r in windows.where(F.col("span") < WINDOW).select("span").distinct().collect())
    n_bits = max(LEAST_FILTER_BITS, 1 << (BITS_PER_WINDOW * windows.count()).bit_length())
    bits = windows.select(F.explode(F.array(*_bits(F.col("hash"), n_bits))).alias("b"))
    found = bits.groupBy(F.shiftright("b", 6).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(b & 63))")).alias("w")).collect()
    held = [0] * (n_bits >> 6)
    for r in found:
        held[r["at"]] = r["w"]
    held = constant_array(held, "bigint")

    def may_hold(h):
        low, high = (F.getbit(F.get(held, F.shiftright(b, 6).cast("int")), b.bitwiseAND(F.lit(63)).cast("int")) == 1 for b in _bits(h, n_bits))
        return low & high

    # Each word that starts a window becomes a row, so Spark compiles what is done to every window.
    def word_lists(values):
        hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
        return let(literal(values), lambda plain: F.array(F.struct(values.alias("values"), plain.alias("plain"), hashes(plain).alias("exact"), hashes(template(values)).alias("loose"))))

    at, size = F.col("doc_at"), F.size("exact")
    window = lambda hashes: F.when(at + WINDOW <= size, F.xxhash64(*(F.get(hashes, at + k) for k in range(WINDOW))))
    runs = [F.when(at + n <= size, _short_hash(F.slice("plain", at + 1, n))) for n in short]
    # One more word on either side, for names of several words.
    near = F.transform(F.sequence(at - 1, at + WINDOW), lambda i: F.when(i >= 0, F.get("values", i)))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.inline(let(_split(_slotted(F.col("text"))), word_lists)))
    starts = texts.select("*", F.posexplode("exact").alias("doc_at", "word"))
    found = starts.select("*", F.posexplode(F.array(window("exact"), window("loose"), *runs)).alias("kind", "hash"))
    # A template without slots is the window itself.
    found = found.where(may_hold(F.col("hash")) & ((F.col("kind") != 1) | (F.col("hash") != window("exact"))))
    candidates = write_stage(found.select("doc_id", "text_key", "hash", "doc_at", near.alias("doc_values")), f"{folder}/candidates")
    pair = ["doc_id", "text_key", "item_id", "item_key"]
    aligned = candidates.join(windows, "hash").withColumn("at", F.col("doc_at") - F.col("item_at"))
    in_order = Window.partitionBy(*pair).orderBy("at")
    apart = F.col("at") - F.lag("at").over(in_order) > F.least(F.lit(WINDOW), F.col("item_size") / 2)
    aligned = aligned.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    aligned = write_stage(aligned.withColumn("place", F.sum("apart").over(in_order)), f"{folder}/aligned")
    place = [*pair, "place"]

    def seen(value, i):
        around = F.slice("doc_values", i + 1, 3)
        names = F.filter(around, lambda w: w.startswith("@"))
        own = F.get("doc_values", i + 1)
        return F.transform(F.when(value.startswith("@") & own.startswith("@"), names).otherwise(F.array(own)), lambda w: F.ltrim(w, F.lit("#~@")))

    slots = F.transform("item_values", lambda v, i: F.when(v.rlike("^[#~@]"), F.struct(v.alias("value"), (F.col("item_at") + i).alias("word"), seen(v, i).alias("seen"))))
    pairs = aligned.select(*place, F.inline(F.array_compact(slots))).select(*place, "value", "word", F.explode("seen").alias("seen"))
    pairs = pairs.groupBy(*place, "value", "seen").agg(F.collect_set("word").alias("words"))
    same = (F.col("seen") == F.ltrim("value", F.lit("#~@"))).alias("same")
    values = pairs.groupBy(*place, "value").agg(F.max(F.struct(F.size("words").alias("n"), same)).alias("best"), F.size(F.array_distinct(F.flatten(F.collect_list("words")))).alias("n"))
    checked = values.groupBy(*place).agg(F.max(F.col("best.n") < F.col("n")).alias("torn"), F.sum((~F.col("best.same")).cast("int")).alias("changed"))
    share = lambda starts: _place_size(F.col(starts), F.col("span")) / F.col("item_size")
    covered = aligned.groupBy(*place).agg(
        F.mode("at", True).alias("at"), F.max("span").alias("span"), F.max("item_size").alias("item_size"),
        F.collect_set("item_at").alias("all"), F.collect_set(F.when(F.col("exact"), F.col("item_at"))).alias("exact"),
    )
    joined = covered.alias("c").join(checked.alias("k"), [F.col(f"c.{c}").eqNullSafe(F.col(f"k.{c}")) for c in place], "left")
    # Where values contradict each other, only what stands there word for word counts.
    joined = joined.select("c.doc_id", "c.text_key", "c.item_id", "at", F.when(F.col("torn"), share("exact")).otherwise(share("all")).alias("share"), F.coalesce("changed", F.lit(0)).alias("changed"))
    return joined.where("share >= 0.5").dropDuplicates(["doc_id", "text_key", "item_id", "at"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found_id, found_key = free_name(docs, "found_id"), free_name(docs, "found_key")
    found = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias(found_id), F.col("text_key").alias(found_key)).distinct()
    same = (F.xxhash64(docs["text"]) == F.col(found_key)) & docs["doc_id"].eqNullSafe(F.col(found_id))
    return docs.join(found, same, "left_anti")
