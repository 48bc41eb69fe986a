"""Search paging: decode result pages, follow the paging chain, plan offsets
for parallel fetching, and cut the fetched pages at the loop's exits.

A search is paged with offsets 0, per_page, 2*per_page, ... .  The service
client requests the next offset only while the previous page's state is
``more``, so the requested pages of a search are the chain of ``more`` pages
from offset 0 plus the first page that is not ``more`` (a missing response
counts as ``request_failed``).

Everything here is keyed by (query_id, page_start): no operator gathers all
pages of one search into one task, so a search holding a large share of the
pages is spread over the cluster like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.json import keep_number_text
from gleaner.functions.states import (
    HITS_USED_STATES,
    ending_expr,
    page_items_array,
    page_state_expr,
    page_total,
    page_total_value,
)
from gleaner.operators.searches import valid_searches
from gleaner.sources.replay import PAGE_KEYS, latest_page_responses
from gleaner.sources.storage import checkpoint_root

SEARCH_COLUMNS = ["query_id", "base_url", "q", "type", "out_dir", "per_page"]
SEARCH_PAGE_COLUMNS = ["query_id", "page_start", "page_state", "total_count", "n_items", "kept"]
# Offsets generated per task when a search's total asks for very many pages.
OFFSETS_PER_CHUNK = 4096


def decode_pages(answered: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse answered page requests and give each page its state.

    ``answered`` has query_id, page_start, per_page, responded, http_status and
    body.  Adds ``page_state``, ``total_count`` (numeric total as bigint),
    ``total_num`` (the same as double, for comparisons), ``n_items`` and
    ``items`` (``array<variant>``, the hits); ``body`` is dropped unless
    ``keep_body``.  A body that
    is not JSON, or repeats a key, parses to NULL and is ``malformed``.
    """
    parsed = answered.withColumn("_v", F.try_parse_json(keep_number_text(F.col("body"))))
    v = F.col("_v")
    keep = [c for c in answered.columns if keep_body or c != "body"]
    decoded = parsed.select(
        *keep,
        page_state_expr(F.col("responded"), F.col("http_status"), v, F.col("page_start"), F.col("per_page")).alias(
            "page_state"
        ),
        page_total_value(v).alias("total_count"),
        F.try_variant_get(page_total(v), "$", "double").alias("total_num"),
        page_items_array(v).alias("items"),
    )
    return decoded.withColumn("n_items", F.size("items")).withColumn(
        "n_items", F.when(F.col("items").isNotNull(), F.col("n_items").cast("int"))
    )


def _searches_for_paging(searches: DataFrame) -> DataFrame:
    return valid_searches(searches).select(*SEARCH_COLUMNS)


def recorded_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Decoded latest attempt of every recorded page a valid search could request.

    Only offsets on the search's page grid (non-negative multiples of
    per_page) can be requested.  The result is hash-partitioned on the page
    key and checkpointed, so every later use parses each body once.
    """
    valid = _searches_for_paging(searches)
    latest = latest_page_responses(page_responses).drop("attempts")
    aligned = latest.join(valid, "query_id").filter(
        (F.col("page_start") >= 0) & (F.col("page_start") % F.col("per_page") == 0)
    )
    decoded = decode_pages(aligned).withColumn("_k", (F.col("page_start") / F.col("per_page")).cast("bigint"))
    # The decoded pages feed several branches (the chain of ``more`` pages,
    # its first break, the deciding page).  A reliable checkpoint parses each
    # body once and cuts the lineage at the shared checkpoint folder.
    checkpoint_root(decoded.sparkSession)
    return decoded.repartition(*PAGE_KEYS).checkpoint(eager=True)


def _first_break(valid: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per search, the index of the first page (in page-grid steps) that is not
    ``more`` or has no recorded row: the smallest index outside the set of
    ``more`` pages.

    That index is 0 or one past a ``more`` page, so it is the smallest
    candidate from {0} and {k+1 : page k is more} that is not itself a ``more``
    page: an anti-join and a grouped minimum, with no per-search ordering.
    """
    more = decoded.filter(F.col("page_state") == "more").select("query_id", "_k")
    candidates = valid.select("query_id", F.lit(0).cast("bigint").alias("_k")).unionByName(
        more.select("query_id", (F.col("_k") + 1).alias("_k"))
    )
    return (
        candidates.join(more, ["query_id", "_k"], "left_anti")
        .groupBy("query_id")
        .agg(F.min("_k").alias("_stop_k"))
    )


def requested_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """The pages the sequential paging loop requests, fully decoded.

    One row per requested page with the search columns, the chosen response
    (``responded``, ``http_status``, ``error``, ``fetched_at``), the decoded
    state, totals, ``items`` and ``kept``.
    """
    valid = _searches_for_paging(searches)
    decoded = recorded_pages(searches, page_responses)
    stops = _first_break(valid, decoded)
    chain = decoded.join(stops, "query_id").filter(F.col("_k") < F.col("_stop_k")).drop("_stop_k")
    deciding_requests = stops.join(valid, "query_id").select(
        *SEARCH_COLUMNS, (F.col("_stop_k") * F.col("per_page")).alias("page_start"), F.col("_stop_k").alias("_k")
    )
    page_values = decoded.drop(*[c for c in SEARCH_COLUMNS if c != "query_id"], "_k")
    deciding = deciding_requests.join(page_values, PAGE_KEYS, "left").select(
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c)
            if c == "responded"
            else F.coalesce(F.col(c), F.lit("request_failed")).alias(c)
            if c == "page_state"
            else F.col(c)
            for c in chain.columns
        ]
    )
    pages = chain.unionByName(deciding)
    return pages.withColumn("kept", F.col("page_state").isin(HITS_USED_STATES)).drop("_k")


def search_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Each valid search's requested pages in paging order, with state and
    whether their hits count (``kept``).  Pages never requested are ignored."""
    return requested_pages(searches, page_responses).select(*SEARCH_PAGE_COLUMNS)


def _spread_offsets(df: DataFrame, n_pages: Column) -> DataFrame:
    """One row per offset 0, per_page, ..., (n_pages-1)*per_page of each row.

    Offsets are generated in two steps: chunk starts first, then, after a
    shuffle on (query_id, chunk), the offsets of each chunk.  A search whose
    total asks for millions of pages is thus expanded by many tasks.
    """
    chunked = df.withColumn("_n_pages", n_pages).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n_pages") - 1, F.lit(OFFSETS_PER_CHUNK).cast("bigint")))
    )
    spread = chunked.repartition("query_id", "_chunk")
    last_in_chunk = F.least(F.col("_chunk") + OFFSETS_PER_CHUNK - 1, F.col("_n_pages") - 1)
    return (
        spread.withColumn("_k", F.explode(F.sequence(F.col("_chunk"), last_in_chunk)))
        .withColumn("page_start", F.col("_k") * F.col("per_page"))
        .drop("_n_pages", "_chunk", "_k")
    )


def _pages_below(total: Column) -> Column:
    """Number of page offsets k*per_page strictly below ``total`` (at least 1)."""
    per_page = F.col("per_page").cast("double")
    return F.greatest(F.ceil(total / per_page).cast("bigint"), F.lit(1).cast("bigint"))


def plan_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Every offset a search must request, planned from its first page.

    When the first page is ``more``, the offsets are 0, per_page, ... below
    its total_count (the step stays per_page even after a short page);
    otherwise only offset 0.  The offsets can then be fetched in parallel.
    """
    valid = _searches_for_paging(searches)
    first = recorded_pages(searches, page_responses.filter(F.col("page_start") == 0))
    first = first.select("query_id", "page_state", "total_num")
    planned = valid.join(first, "query_id", "left")
    n_pages = F.when(F.col("page_state") == "more", _pages_below(F.col("total_num"))).otherwise(F.lit(1).cast("bigint"))
    return _spread_offsets(planned, n_pages).select("query_id", "page_start", "per_page")


def cut_fetched_pages(fetched: DataFrame) -> DataFrame:
    """Apply the paging loop's exits to pages fetched in parallel.

    Per search, keep pages up to and including the first whose state is not
    ``more`` (all of them when every page is ``more``).  ``hits_used`` marks
    the kept pages whose hits count; ``ending`` says how the search's paging
    ended.  The cut point is a grouped minimum joined back, so no search's
    pages are sorted together.
    """
    deciding = (
        fetched.filter(F.col("page_state") != "more")
        .groupBy("query_id")
        .agg(F.min(F.struct("page_start", "page_state")).alias("_d"))
    )
    joined = fetched.join(deciding, "query_id", "left")
    kept = joined.filter(F.col("_d").isNull() | (F.col("page_start") <= F.col("_d.page_start")))
    return kept.withColumn("hits_used", F.col("page_state").isin(HITS_USED_STATES)).withColumn(
        "ending", ending_expr(F.col("_d.page_state"))
    ).drop("_d")


def _cut_recorded_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """The planned pages up to each search's first that is not ``more``, with ``hits_used`` and ``ending``.

    A planned page without a recorded answer ends its search, so the recorded
    pages and the one after them are all that can be kept: no offsets are
    listed, whatever total a service claims.
    """
    pages = requested_pages(searches, page_responses)
    first = pages.filter(F.col("page_start") == 0).select("query_id", F.col("total_num").alias("_planned_below"))
    # A search goes past its first page only if that page is ``more``, and then it has a total.
    planned = (F.col("page_start") == 0) | (F.col("page_start") < F.col("_planned_below"))
    return cut_fetched_pages(pages.join(first, "query_id").filter(planned).drop("_planned_below"))


def cut_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Planned pages fetched from recorded responses, cut at the loop's exits."""
    return _cut_recorded_pages(searches, page_responses).select("query_id", "page_start", "page_state", "hits_used", "ending")


def next_offsets(searches: DataFrame, cut: DataFrame, most: int | None = None) -> DataFrame:
    """Offsets of the next paging round for searches whose pages were all ``more``.

    From the search's largest requested offset L and the total T reported by
    the page at L: L+per_page, L+2*per_page, ... below T; with ``most``, no more
    than so many of them, whatever total the service claims.
    """
    valid = _searches_for_paging(searches)
    unfinished = cut.filter(F.col("ending") == "unfinished")
    last = unfinished.groupBy("query_id").agg(F.max(F.struct("page_start", "total_num")).alias("_l"))
    base = last.join(valid, "query_id").select(
        "query_id", "per_page", F.col("_l.page_start").alias("_last"), F.col("_l.total_num").alias("_total")
    )
    remaining = F.ceil((F.col("_total") - F.col("_last")) / F.col("per_page").cast("double")).cast("bigint") - 1
    base = base.filter(F.col("_total").isNotNull() & (remaining >= 1))
    if most is not None:
        remaining = F.least(remaining, F.lit(most).cast("bigint"))
    spread = _spread_offsets(base, remaining)
    return spread.select(
        "query_id", (F.col("page_start") + F.col("_last") + F.col("per_page")).alias("page_start"), "per_page"
    )


def next_round_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """The second paging round planned from the newest totals (recorded responses)."""
    return next_offsets(searches, _cut_recorded_pages(searches, page_responses)).select("query_id", "page_start")


def replay_pages(searches: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Recorded responses for the planned page requests: the latest attempt,
    whether it is a response, and how many distinct attempts were recorded."""
    planned = plan_pages(searches, page_responses).select("query_id", "page_start")
    # Attempts are counted apart from the bodies, which then move once.
    attempts = page_responses.groupBy(*PAGE_KEYS).agg(F.count_distinct("fetched_at").alias("attempts"))
    latest = latest_page_responses(page_responses).drop("attempts")
    answered = planned.join(latest, PAGE_KEYS, "left").join(attempts, PAGE_KEYS, "left")
    return answered.select(
        "query_id",
        "page_start",
        F.coalesce(F.col("responded"), F.lit(False)).alias("responded"),
        "http_status",
        "body",
        "error",
        "fetched_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )
