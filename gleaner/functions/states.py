"""Rule chains that classify pages, metadata checks and hits.

Each chain is an ordered ``when``: the first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.http import is_http_failure
from gleaner.functions.json import is_json_number, is_json_object, json_text, truthy, variant_at

# Page states, in the order their rules are tried.
PAGE_STATES = ["request_failed", "malformed", "api_error", "empty", "bad_total", "last", "more"]
# Pages whose hits are processed.
HITS_USED_STATES = ["more", "last", "bad_total"]
# How a search's paging ended, by the state of the first page that is not "more".
ENDINGS = {
    "last": "normal",
    "empty": "normal",
    "api_error": "early",
    "request_failed": "fatal",
    "malformed": "fatal",
    "bad_total": "fatal",
}
# Per-hit outcomes, in the order their rules are tried.
OUTCOMES = [
    "malformed_item",
    "not_downloadable",
    "metadata_failed",
    "no_locator",
    "unsafe_name",
    "fetch_failed",
    "forbidden",
    "http_error",
    "saved",
]
# Outcomes that end a run that stops on errors.
FATAL_OUTCOMES = ["malformed_item", "metadata_failed", "fetch_failed", "http_error"]
# Outcomes whose hit sent a download request.
FETCHED_OUTCOMES = ["fetch_failed", "forbidden", "http_error", "saved"]
# Metadata states whose hit sent a metadata request.
METADATA_REQUESTED_STATES = ["ok", "http_error", "transport_error"]
# Status that means the file may not be downloaded with these credentials.
FORBIDDEN_STATUS = 403
# The only search status that carries results.
OK_STATUS_JSON = '"OK"'


def page_total(body: Column) -> Column:
    """The page's ``data.total_count`` variant (SQL NULL when absent)."""
    return variant_at(body, "$.data.total_count")


def page_items(body: Column) -> Column:
    """The page's ``data.items`` variant (SQL NULL when absent)."""
    return variant_at(body, "$.data.items")


def page_state_expr(responded: Column, http_status: Column, body: Column, page_start: Column, per_page: Column) -> Column:
    """State of one search page from its response.

    ``body`` is the parsed response (``try_parse_json``): NULL when it is not
    JSON or repeats a key.  ``responded`` is false when no response arrived.
    """
    items = page_items(body)
    # A list with a first item needs no look at the others, which make up nearly all of the body.
    has_items = F.try_variant_get(body, "$.data.items[0]", "variant").isNotNull()
    data_is_object = F.try_variant_get(body, "$.data", "struct<>").isNotNull()
    total = page_total(body)
    total_num = F.try_variant_get(total, "$", "double")
    status_ok = F.coalesce(json_text(variant_at(body, "$.status")) == F.lit(OK_STATUS_JSON), F.lit(False))
    total_bad = total.isNotNull() & ~is_json_number(total)
    reached_end = (page_start + per_page) >= F.coalesce(total_num, F.lit(0.0))
    return (
        F.when(~responded | F.coalesce(is_http_failure(http_status), F.lit(False)), F.lit("request_failed"))
        .when(~is_json_object(body), F.lit("malformed"))
        .when(~status_ok, F.lit("api_error"))
        .when(
            has_items,
            F.when(total_bad, F.lit("bad_total")).when(reached_end, F.lit("last")).otherwise(F.lit("more")),
        )
        .when(~data_is_object & variant_at(body, "$.data").isNotNull(), F.lit("malformed"))
        .when(~truthy(items), F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )


def page_total_value(body: Column) -> Column:
    """Numeric ``total_count`` as bigint, NULL when absent or not a number."""
    total = page_total(body)
    return F.when(is_json_number(total), F.try_variant_get(total, "$", "double").cast("bigint"))


def page_items_array(body: Column) -> Column:
    """``data.items`` as ``array<variant>``; NULL unless it is an array."""
    return F.try_variant_get(body, "$.data.items", "array<variant>")


def ending_expr(deciding_state: Column) -> Column:
    """How a search's paging ended; NULL deciding state means ``unfinished``."""
    chain = F.when(deciding_state.isNull(), F.lit("unfinished"))
    for state, ending in ENDINGS.items():
        chain = chain.when(deciding_state == F.lit(state), F.lit(ending))
    return chain


def metadata_state_expr(is_object: Column, can_download: Column, dataset_id: Column, responded: Column, status: Column) -> Column:
    """State of a hit's dataset-metadata check.

    Only a missing response blocks the download; an HTTP error is recorded
    and the hit goes on.
    """
    return (
        F.when(~is_object | ~can_download, F.lit("not_requested"))
        .when(dataset_id.isNull(), F.lit("no_id"))
        .when(~F.coalesce(responded, F.lit(False)), F.lit("transport_error"))
        .when(is_http_failure(status), F.lit("http_error"))
        .otherwise(F.lit("ok"))
    )


def outcome_expr(
    is_object: Column,
    can_download: Column,
    metadata_state: Column,
    download_url: Column,
    unsafe: Column,
    responded: Column,
    status: Column,
) -> Column:
    """Outcome of one hit; ``responded``/``status`` describe its download."""
    return (
        F.when(~is_object, F.lit("malformed_item"))
        .when(~can_download, F.lit("not_downloadable"))
        .when(metadata_state == F.lit("transport_error"), F.lit("metadata_failed"))
        .when(download_url.isNull(), F.lit("no_locator"))
        .when(F.coalesce(unsafe, F.lit(False)), F.lit("unsafe_name"))
        .when(~F.coalesce(responded, F.lit(False)), F.lit("fetch_failed"))
        .when(status == F.lit(FORBIDDEN_STATUS), F.lit("forbidden"))
        .when(is_http_failure(status), F.lit("http_error"))
        .otherwise(F.lit("saved"))
    )


def is_fatal_expr(outcome: Column) -> Column:
    """Outcomes that would end a run stopping on errors."""
    return outcome.isin(FATAL_OUTCOMES)
