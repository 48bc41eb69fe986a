"""Parallel page planning, replay and cutting agree with plain-Python
versions built on the sequential model's page rules."""

import json
import os
from datetime import datetime

import pytest

from gleaner.operators.pages import cut_pages, next_round_pages
from gleaner.sources.tables import SCHEMAS
from tests import model

ENDINGS = {"last": "normal", "empty": "normal", "api_error": "early", "request_failed": "fatal",
           "malformed": "fatal", "bad_total": "fatal"}


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _planned(root):
    latest, attempts = model.latest(model.rows(root, "page_responses"), lambda r: (r["query_id"], r["page_start"]))
    plans = {}
    for s in model.rows(root, "searches"):
        per_page = s["per_page"] if s["per_page"] is not None else 50
        if per_page < 1:
            continue
        state, total, _, _ = model.page_state(latest.get((s["query_id"], 0)), 0, per_page)
        offsets = [0]
        if state == "more":
            offsets = list(range(0, max(total, 1), per_page)) or [0]
        plans[s["query_id"]] = (per_page, offsets)
    return plans, latest, attempts


def test_a_false_total_leaves_other_searches_complete(spark):
    """One search claims 10^15 hits but has one page; the other's newest total grew past its plan."""
    page = lambda query, start, total: (query, start, datetime(2026, 1, 1), 200, json.dumps({"status": "OK", "data": {"total_count": total, "items": [{}, {}]}}), None)
    searches = spark.createDataFrame([(q, "http://r", "*", "file", 2, q) for q in "ab"], SCHEMAS["searches"])
    pages = spark.createDataFrame([page("a", 0, 10**15), page("b", 0, 4), page("b", 2, 9), page("b", 4, 9)], SCHEMAS["page_responses"])
    cut = [("a", 0, "more", "fatal"), ("a", 2, "request_failed", "fatal"), ("b", 0, "more", "unfinished"), ("b", 2, "more", "unfinished")]
    assert sorted(tuple(r) for r in cut_pages(searches, pages).drop("hits_used").collect()) == cut
    assert sorted(tuple(r) for r in next_round_pages(searches, pages).collect()) == [("b", 4), ("b", 6), ("b", 8)]
