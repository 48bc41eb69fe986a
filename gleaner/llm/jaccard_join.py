"""Exact similarity join of documents on the Jaccard index of word shingles.

Two documents link when they share at least 80 % of all distinct five-word
shingles that either has.  The join finds all links that matter to the
groups: it skips a pair only when both are known to be in one group.

1. Each text becomes a sorted set of shingle hashes.  Texts with equal sets
   are one *node*, so thousands of copies cost as much as one.
2. Any two linked sets share one of the first ``n - ceil(0.8 n) + 1``
   shingles of each under any common order, and one more for each further
   shingle looked at.  The order puts shingles that many documents hold last,
   so shared passages rarely appear there.  Nodes with too few shared shingles
   among their first ones link to nothing and go no further.
3. A shingle held by two or more nodes names its smallest node as leader; each node
   joins the groups of its leaders.  Large groups are cut into blocks.  Short
   parity maps of the sets bound how much two sets can share; nodes without
   any possible partner in their groups leave before whole sets are moved.
4. Inside a block the parity maps tell again which nodes may link to one they are
   not yet grouped with; for these a T-occurrence search runs over inverted lists (DivideSkip):
   short lists are merged with a heap, long ones are only probed for the
   candidates found, and those that reach the required overlap are linked.
5. Groups cut into blocks get a second search for nodes outside
   the group's main component against every block.

Frequencies only steer the order; whatever they are, no link is lost.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.columns import free_name
from gleaner.llm.components import connected_components
from gleaner.llm.words import shingle_sets
from gleaner.sources.storage import new_run_folder, write_stage

#: Nodes searched together at most.
BLOCK = 256
#: Frequent shingles told apart at most, and bits of the membership filters: both bound what every task receives.
FREQUENT = 1 << 17
FILTER_BITS = 1 << 25
MAP_BITS = 2048
_TEXTS = 512
_REMEMBERED = 1_000_000  # nodes by which a task tells copies it has already seen


def needed(n: int) -> int:
    """The least overlap that a set of ``n`` shingles has with any set it links to."""
    return (80 * n + 99) // 100


def further(n: int) -> int:
    """How many more first shingles a set of ``n`` shows than one link takes."""
    return n // 20


def linked(a: int, b: int, common: int) -> bool:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared items reach 80 % of their union."""
    return 100 * common >= 80 * (a + b - common)


def node_of(items: np.ndarray) -> int:
    """A 64-bit name of the whole set."""
    total = int(np.bitwise_xor.reduce(items * np.uint64(0xD6E8FEB86659FD93)) ^ np.add.reduce(items, dtype=np.uint64))
    return int(np.uint64(total ^ len(items)).astype(np.int64))


def parity_map(items: np.ndarray) -> bytes:
    """Whether an odd number of items falls in each of ``MAP_BITS`` classes.  Two sets differ in at least as many items as their maps in bits."""
    return np.packbits(np.bincount((items >> np.uint64(40)).astype(np.int64) & (MAP_BITS - 1), minlength=MAP_BITS).astype(np.uint8) & 1).tobytes()


def may_link(maps: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
    """Which sets, by their parity maps (a row of 64-bit words each) and sizes, may link to set ``i``; False is certain."""
    apart = np.bitwise_count(maps ^ maps[i]).sum(1, dtype=np.int64)
    return (9 * apart <= sizes + sizes[i]) & (5 * np.minimum(sizes, sizes[i]) >= 4 * np.maximum(sizes, sizes[i]))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(at, _TEXTS)


def _digests(batches):
    """A row for each document, then the shingles that two or more documents of a run of texts hold."""
    held, size = [], 0

    def frequent():
        items, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, int))
        keep = counts > 1
        n = int(keep.sum())
        return pa.record_batch(
            {"doc_id": pa.nulls(n, pa.int64()), "key": pa.nulls(n, pa.int64()), "n_shingles": pa.array(counts[keep], pa.int64()), "node": pa.nulls(n, pa.int64()), "map": pa.nulls(n, pa.binary()), "shingle": pa.array(items[keep].view(np.int64))}
        )

    for batch in _batches(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "key": batch.column("key"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                "map": pa.array([parity_map(s) if len(s) else None for s in sets], pa.binary()),
                "shingle": pa.nulls(len(sets), pa.int64()),
            }
        )
        held += sets
        size += sum(map(len, sets))
        if size > 1 << 20:
            yield frequent()
            held, size = [], 0
    yield frequent()


def first_shingles(items: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first shingles of a set: rare ones by hash, then frequent ones from the rarest."""
    count = len(items) - needed(len(items)) + 1 + further(len(items))
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, items), len(frequent) - 1)
        often = frequent[at] == items
        rare = items[~often]
        if len(rare) < count:
            return np.concatenate([rare, items[often][np.argsort(rank[at[often]], kind="stable")][: count - len(rare)]])
        items = rare
    return items[:count]


def may_have(bits: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    """Which values the filter may hold; False is certain."""
    if bits is None:
        return np.ones(len(values), bool)
    at = values.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _postings(frequent: np.ndarray, rank: np.ndarray, bits: np.ndarray | None = None):
    """First shingles of every node; with ``bits``, those that may be shared, with ``routes`` (enough for a
    linked set to share one) and ``least`` (how many of them a linked set shares)."""

    def run(batches):
        seen: set[int] = set()
        for batch in _batches(batches):
            nodes, items, routes, least = [], [], [], []
            for own in shingle_sets(batch.column("text")):
                if not len(own) or (node := node_of(own)) in seen:
                    continue
                if len(seen) < _REMEMBERED:
                    seen.add(node)
                first = first_shingles(own, frequent, rank)
                early = np.arange(len(first)) <= len(own) - needed(len(own))
                if bits is not None:
                    held = may_have(bits, first)
                    first, early = first[held], early[held]
                    if len(first) <= further(needed(len(own))):
                        continue
                items.append(first)
                routes.append(early)
                nodes.append(np.full(len(first), node, np.int64))
                least.append(np.full(len(first), 1 + further(needed(len(own))), np.int32))
            if items:
                found = {"shingle": pa.array(np.concatenate(items).view(np.int64)), "node": pa.array(np.concatenate(nodes))}
                if bits is not None:
                    found |= {"routes": pa.array(np.concatenate(routes)), "least": pa.array(np.concatenate(least))}
                yield pa.record_batch(found)

    return run


def _with_partner(batches):
    """Of each leader's nodes, which come together, those whose parity map allows a link with another."""

    def possible(rows):
        sizes = np.array([r[1] for r in rows])
        maps = np.frombuffer(b"".join(r[2] for r in rows), np.uint64).reshape(len(rows), -1)
        for i, (node, _, _) in enumerate(rows):
            if may_link(maps, sizes, i).sum() > 1:
                yield node

    key, rows = None, []
    for batch in batches:
        kept = []
        for leader, *row in zip(*(batch.column(c).to_pylist() for c in ("leader", "node", "n_shingles", "map"))):
            if leader != key:
                kept += [(key, node) for node in possible(rows)] if len(rows) > 1 else []
                key, rows = leader, []
            rows.append(row)
        yield pa.record_batch({"leader": pa.array([k for k, _ in kept], pa.int64()), "node": pa.array([n for _, n in kept], pa.int64())})
    last = list(possible(rows)) if len(rows) > 1 else []
    yield pa.record_batch({"leader": pa.array([key] * len(last), pa.int64()), "node": pa.array(last, pa.int64())})


def _node_sets(bits: np.ndarray):
    def run(batches):
        seen: set[int] = set()
        for batch in _batches(batches):
            rows = [(node_of(s), s) for s in shingle_sets(batch.column("text")) if len(s)]
            hit = may_have(bits, np.array([n for n, _ in rows], np.int64))
            rows = [r for r, h in zip(rows, hit) if h and r[0] not in seen]
            rows = list(dict(rows).items())
            seen.update(n for n, _ in rows)
            yield pa.record_batch({"node": pa.array([n for n, _ in rows], pa.int64()), "items": pa.array([s.tobytes() for _, s in rows], pa.binary())})

    return run


def membership_filter(values: DataFrame) -> np.ndarray:
    """A bit for the last digits of each long in the one column of ``values``; its size is fixed."""
    value = F.col(values.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = values.groupBy(F.shiftright(value, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int({values.columns[0]} & 63))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def search_links(sets: list[np.ndarray], group: list[int], n_queries: int | None = None) -> list[tuple[int, int]]:
    """Links that join the groups of ``sets``: after them no two linked sets are apart.

    ``group`` has the group each set is already in.  With ``n_queries`` only
    the first so many sets look for partners, among all.
    """
    parent = {g: g for g in group}

    def top(g):
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    links: list[tuple[int, int]] = []
    if len(parent) == 1:
        return links
    queries = range(len(sets) if n_queries is None else n_queries)
    items, slots = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[np.argsort(slots, kind="stable")]
    sizes = np.bincount(slots, minlength=len(items))
    ends = np.cumsum(sizes)
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *lengths])
    maps = np.frombuffer(b"".join(map(parity_map, sets)), np.uint64).reshape(len(sets), -1)
    for q in queries:
        if not any(top(group[c]) != top(group[q]) for c in np.flatnonzero(may_link(maps, lengths, q)).tolist()):
            continue
        own = slots[starts[q] : starts[q + 1]]
        own = own[sizes[own] > 1]
        least = needed(len(sets[q]))
        if len(own) < least:
            continue
        own = own[np.argsort(-sizes[own], kind="stable")]
        lists = [owners[ends[s] - sizes[s] : ends[s]].tolist() for s in own.tolist()]
        n_long = min(least - 1, int(least / (0.01 * np.log2(len(lists[0]) + 1) + 1)))
        for c, same in groupby(heapq.merge(*lists[n_long:])):
            common = sum(1 for _ in same)
            if common < least - n_long or top(group[c]) == top(group[q]):
                continue
            for held in lists[:n_long]:
                at = bisect_left(held, c)
                common += at < len(held) and held[at] == c
            if linked(len(sets[q]), len(sets[c]), common):
                links.append((q, c))
                parent[top(group[c])] = top(group[q])
                if len(links) == len(parent) - 1:  # every link joined two groups, so none is apart now
                    return links
    return links


def _search(batches):
    """Search each run of rows with one (leader, part, block), which come together."""

    def found(rows):
        rows = list({r[0]: r for r in rows}.values())
        rows.sort(key=lambda r: (not r[3], r[0]))
        nodes = [r[0] for r in rows]
        asks = sum(r[3] for r in rows)
        return [(nodes[i], nodes[j]) for i, j in search_links([np.frombuffer(r[1], np.uint64) for r in rows], [r[2] for r in rows], asks)] if asks else []

    key, rows = None, []
    for batch in batches:
        links = []
        columns = [batch.column(c).to_pylist() for c in ("leader", "part", "block", "node", "items", "component", "asks")]
        for leader, part, block, node, items, component, asks in zip(*columns):
            if key != (leader, part, block):
                links += found(rows)
                key, rows = (leader, part, block), []
            rows.append((node, items, component, asks))
        if links:
            yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    if links := found(rows):
        yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Search ``members`` (leader, part, block, node, component, asks) with their sets."""
    keys = ["leader", "part", "block"]
    # A search takes far longer than the size of its rows tells, so the number of tasks is fixed: Spark would merge small ones.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = members.join(sets, "node").repartition(tasks, *keys).sortWithinPartitions(*keys)
    return rows.mapInArrow(_search, "a long, b long")


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links, itself included), ``text_key``.

    Texts are compared in lower case (A-Z).  A null text, or one without words,
    has no shingles and links to nothing; repeated rows stay separate rows of
    one component.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "jaccard-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), F.col("text").cast("string").alias("text"))
    digests = write_stage(texts.mapInArrow(_digests, "doc_id long, key long, n_shingles long, node long, map binary, shingle long"), f"{folder}/digests")
    documents = digests.where("shingle IS NULL").drop("shingle", "map")
    maps = digests.where("node IS NOT NULL").select("node", "n_shingles", "map")

    often = digests.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n_shingles").alias("n")).where("n > 15")
    often = often.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    frequent, rank = often.column("shingle").to_numpy().view(np.uint64), often.column("n").to_numpy()
    order = np.argsort(frequent)
    frequent, rank = frequent[order], rank[order]

    only = texts.select("text")
    postings = only.mapInArrow(_postings(frequent, rank), "shingle long, node long")
    leaders = postings.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader <> last")
    leaders = write_stage(leaders.drop("last"), f"{folder}/leaders")
    shared = only.mapInArrow(_postings(frequent, rank, membership_filter(leaders.select("shingle"))), "shingle long, node long, routes boolean, least int")
    nodes = shared.join(leaders, "shingle").groupBy("node").agg(
        F.count_distinct("shingle").alias("shared"), F.max("least").alias("least"), F.collect_set(F.when(F.col("routes"), F.col("leader"))).alias("leaders")
    )
    members = write_stage(nodes.where("shared >= least").select(F.explode("leaders").alias("leader"), "node"), f"{folder}/members")

    sizes = members.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1")
    small = members.join(sizes.where(f"n <= {BLOCK}"), "leader").select("leader", "node")
    maps = maps.join(small.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    possible = small.join(maps, "node").repartition("leader").sortWithinPartitions("leader").mapInArrow(_with_partner, "leader long, node long")
    members = write_stage(possible.union(members.join(sizes.where(f"n > {BLOCK}"), "leader").select("leader", "node")), f"{folder}/possible")

    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(sizes, "leader").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    everywhere = F.when(F.col("leader") == F.col("node"), F.expr("sequence(0L, blocks - 1)")).otherwise(F.array("block"))
    first = members.select("leader", F.lit(0).cast("long").alias("part"), F.explode(everywhere).alias("block"), "node", F.col("node").alias("component"), F.lit(True).alias("asks"))
    sets = only.mapInArrow(_node_sets(membership_filter(members.select("node"))), "node long, items binary").dropDuplicates(["node"])
    links = write_stage(_links(first, sets), f"{folder}/links")
    components = write_stage(connected_components(links), f"{folder}/components")

    cut = members.where("blocks > 1").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    cut = write_stage(cut, f"{folder}/cut")
    main = cut.groupBy("leader", "component").count().groupBy("leader").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    apart = cut.join(main, "leader").where("component <> main")
    parts = apart.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    if not parts.isEmpty():
        asking = apart.join(parts, "leader").select("leader", F.expr("pmod(xxhash64(node, 1), parts)").alias("part"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "node", "component", F.lit(True).alias("asks"))
        asked = cut.join(parts, "leader").select("leader", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "block", "node", "component", F.lit(False).alias("asks"))
        rows = asking.union(asked).groupBy("leader", "part", "block", "node", "component").agg(F.max("asks").alias("asks"))
        sets = only.mapInArrow(_node_sets(membership_filter(rows.select("node"))), "node long, items binary").dropDuplicates(["node"])
        more = write_stage(_links(rows, sets), f"{folder}/more-links")
        components = write_stage(connected_components(reduce(DataFrame.union, [links, more])), f"{folder}/all-components")

    smallest = documents.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("low"))
    named = smallest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("low").alias("component_id")), "component").select("node", "component_id", "component")
    grouped = documents.where("node IS NOT NULL").join(named, "node")
    alone = documents.where("node IS NULL").withColumns({"component_id": F.col("doc_id"), "component": F.lit(None).cast("long")})
    columns = ["doc_id", "n_shingles", "component_id", "component", F.col("key").alias("text_key")]
    return grouped.select(*columns).union(alone.select(*columns))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with
    the smallest doc_id (repeated rows of it count as one).  Documents without words all stay."""
    found = near_duplicates(docs).where("component IS NOT NULL")
    keep = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("kept"))
    key, kept_id, kept_key = (free_name(docs, name) for name in ("text_key", "kept_id", "kept_key"))
    keep = keep.select(F.col("kept.doc_id").alias(kept_id), F.col("kept.text_key").alias(kept_key))
    worded = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    keyed = docs.where(worded).withColumn(key, F.xxhash64("text"))
    kept = keyed.join(keep, (F.col(key) == F.col(kept_key)) & F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
    return kept.dropDuplicates(["doc_id", key]).drop(key).union(docs.where(~worded))
