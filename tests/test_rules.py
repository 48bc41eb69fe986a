"""Every branch of the page, hit and paging rules, on rows built here.

Hosts, ids, names and bodies below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from gleaner.operators.items import explode_pages
from gleaner.operators.pages import (
    cut_fetched_pages,
    decode_pages,
    plan_pages,
    requested_pages,
)
from gleaner.plans.frames import harvest_frames
from gleaner.sources.tables import SCHEMAS, HarvestInputs

BASE = "https://repo.example"
ACCESS = BASE + "/api/access/datafile/"
T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _searches(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["searches"])


def _search(query_id, per_page=50, out_dir="out"):
    return (query_id, BASE, "fileType:.qdpx", "file", per_page, out_dir)


def _page(query_id, start, body, status=200, minutes=0):
    return (query_id, start, T0 + dt.timedelta(minutes=minutes), status, body, None)


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["page_responses"])


def _ok(total, items, extra=None):
    data = {"items": items}
    if total is not ...:
        data["total_count"] = total
    return json.dumps({"status": "OK", "data": data, **(extra or {})})


PAGE_CASES = [
    # (name, page_start, http status, body, expected state)
    ("more", 0, 200, _ok(51, [{}]), "more"),
    ("exact_end", 0, 200, _ok(50, [{}]), "last"),
    ("no_total", 0, 200, _ok(..., [{}]), "last"),
    ("null_total", 0, 200, _ok(None, [{}]), "bad_total"),
    ("text_total", 0, 200, _ok("51", [{}]), "bad_total"),
    ("no_items", 0, 200, _ok(500, []), "empty"),
    ("null_items", 0, 200, '{"status":"OK","data":{"items":null}}', "empty"),
    ("no_data", 0, 200, '{"status":"OK"}', "empty"),
    ("null_data", 0, 200, '{"status":"OK","data":null}', "malformed"),
    ("text_items", 0, 200, '{"status":"OK","data":{"items":"x"}}', "malformed"),
    ("zero_items", 0, 200, '{"status":"OK","data":{"items":0}}', "empty"),
    ("error_status", 0, 200, '{"status":"ERROR","data":null}', "api_error"),
    ("lower_ok", 0, 200, '{"status":"ok","data":{"items":[{}]}}', "api_error"),
    ("no_status", 0, 200, "{}", "api_error"),
    ("html", 0, 200, "<html>", "malformed"),
    ("array_body", 0, 200, "[]", "malformed"),
    ("duplicate_keys", 0, 200, '{"status":"OK","status":"OK","data":{"items":[{}]}}', "malformed"),
    ("truncated", 0, 200, '{"status":"OK","data":{"items":[{}', "malformed"),
    ("server_error", 0, 503, "{}", "request_failed"),
    ("rate_limited", 0, 429, _ok(1, [{}]), "request_failed"),
    ("no_answer", 0, None, None, "request_failed"),
]


def test_page_states(spark):
    searches = _searches(spark, [_search(name) for name, *_ in PAGE_CASES] + [_search("unrecorded")])
    rows = [_page(name, start, body, status) for name, start, status, body, _ in PAGE_CASES]
    rows.append(_page("more", 50, _ok(51, [{}])))
    got = {(r["query_id"], r["page_start"]): r["page_state"]
           for r in requested_pages(searches, _pages(spark, rows)).collect()}
    want = {(name, start): state for name, start, _, _, state in PAGE_CASES}
    want[("more", 50)] = "last"
    want[("unrecorded", 0)] = "request_failed"
    assert got == want


def test_page_states_of_odd_items(spark):
    kinds = {
        "[null]": "last", "[[]]": "last", "[]": "empty", "{}": "empty", "null": "empty", "0": "empty", "-0.0": "empty",
        '""': "empty", '{"0": 1}': "malformed", '"0"': "malformed", "0.5": "malformed", "-1": "malformed", "true": "malformed",
    }
    bodies = {f'{{"status": "OK", "data": {{"total_count": 1, "items": {items}}}}}': state for items, state in kinds.items()}
    bodies |= {f'{{"status": "OK", "data": {data}}}': "malformed" for data in ("null", "[]", "[1]", '"x"')}
    bodies |= {'{"status": "OK"}': "empty", '{"status": "OK", "data": {}}': "empty"}
    pages = spark.createDataFrame([(b,) for b in bodies], "body string").selectExpr(
        "body", "true as responded", "200 as http_status", "0L as page_start", "10 as per_page"
    )
    assert {r["body"]: r["page_state"] for r in decode_pages(pages, keep_body=True).select("body", "page_state").collect()} == bodies


def test_hits_are_taken_apart_once(spark):
    item = """parse_json(concat('{"name": "', id, '", "file_id": 7, "canDownloadFile": 1}'))"""
    pages = spark.range(2).selectExpr(
        "'q' as query_id", "id as page_start", "'b' as base_url", "'o' as out_dir", "true as kept", f"array({item}, parse_json('[1]')) as items"
    )
    hits = explode_pages(pages)
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(_hit") == 1
    found = {(r["page_start"], r["pos"]): (r["is_object"], r["name"], r["file_id"], r["url"], r["can_download"]) for r in hits.collect()}
    odd = (False, None, None, None, False)
    assert found == {(0, 0): (True, "0", "7", None, True), (0, 1): odd, (1, 0): (True, "1", "7", None, True), (1, 1): odd}


def test_latest_attempt_wins_and_late_rows(spark):
    searches = _searches(spark, [_search("q")])
    rows = [
        _page("q", 0, None, 503, minutes=0),
        _page("q", 0, _ok(60, [{}]), 200, minutes=30),
        _page("q", 0, _ok(60, [{}]), 200, minutes=30),
        _page("q", 50, _ok(60, [{}]), 200, minutes=90),
        _page("q", 50, None, 500, minutes=10),
        _page("q", 100, _ok(60, [{}]), 200, minutes=5),
    ]
    got = sorted((r["page_start"], r["page_state"]) for r in requested_pages(searches, _pages(spark, rows)).collect())
    assert got == [(0, "more"), (50, "last")]


def test_per_page_rules(spark):
    searches = _searches(spark, [_search("default", None), _search("zero", 0), _search("ten", 10)])
    rows = [_page("default", 0, _ok(120, [{}])), _page("default", 50, _ok(120, [{}])),
            _page("default", 100, _ok(120, [{}])), _page("zero", 0, _ok(5, [{}])), _page("ten", 0, _ok(5, [{}]))]
    got = sorted((r["query_id"], r["page_start"], r["page_state"])
                 for r in requested_pages(searches, _pages(spark, rows)).collect())
    assert got == [("default", 0, "more"), ("default", 50, "more"), ("default", 100, "last"), ("ten", 0, "last")]


CUT_CASES = [
    # states at offsets 0, 50, 100; kept offsets; offsets whose hits count; ending
    (["more", "more", "last"], [0, 50, 100], [0, 50, 100], "normal"),
    (["more", "last", "more"], [0, 50], [0, 50], "normal"),
    (["more", "empty", "last"], [0, 50], [0], "normal"),
    (["more", "api_error", "last"], [0, 50], [0], "early"),
    (["more", "request_failed", "last"], [0, 50], [0], "fatal"),
    (["bad_total", "last"], [0], [0], "fatal"),
    (["empty"], [0], [], "normal"),
    (["more", "more"], [0, 50], [0, 50], "unfinished"),
]


def test_cut_pages(spark):
    rows = []
    for i, (states, *_rest) in enumerate(CUT_CASES):
        rows += [(f"c{i}", 50 * k, s, None) for k, s in enumerate(states)]
    fetched = spark.createDataFrame(rows, "query_id string, page_start bigint, page_state string, total_num double")
    got = {}
    for r in cut_fetched_pages(fetched).collect():
        got.setdefault(r["query_id"], []).append((r["page_start"], r["hits_used"], r["ending"]))
    for i, (_, kept, used, ending) in enumerate(CUT_CASES):
        rows = sorted(got.get(f"c{i}", []))
        assert [p for p, _, _ in rows] == kept
        assert [p for p, u, _ in rows if u] == used
        assert {e for _, _, e in rows} == {ending}


@pytest.mark.parametrize("total,offsets", [(0, [0]), (1, [0]), (50, [0]), (51, [0, 50]), (100, [0, 50]),
                                           (101, [0, 50, 100])])
def test_plan_pages_from_first_total(spark, total, offsets):
    searches = _searches(spark, [_search("q")])
    rows = [_page("q", 0, _ok(total, [{}] * 50))]
    got = sorted(r["page_start"] for r in plan_pages(searches, _pages(spark, rows)).collect())
    # A total of at most one page makes the first page the last: only offset 0.
    assert got == offsets


# One page of hits covering every outcome rule: (hit, metadata status, file status, expected values).
U = BASE + "/f/u"
HIT_CASES = [
    ({"canDownloadFile": True, "file_id": "1", "name": "a.qdpx", "url": U + "1", "dataset_persistent_id": "D1"},
     200, 200, "ok", U + "1", "1_a.qdpx", "saved"),
    ({"canDownloadFile": False, "url": U + "2", "dataset_persistent_id": "D2"}, None, None,
     "not_requested", None, None, "not_downloadable"),
    ({"url": U + "3"}, None, None, "not_requested", None, None, "not_downloadable"),
    ({"canDownloadFile": None, "url": U + "4"}, None, None, "not_requested", None, None, "not_downloadable"),
    ({"canDownloadFile": "false", "name": "b.qdpx", "url": U + "5"}, None, 200, "no_id", U + "5", "b.qdpx", "saved"),
    ({"canDownloadFile": True, "file_id": 6, "name": "a.qdpx"}, None, 200, "no_id", ACCESS + "6", "6_a.qdpx", "saved"),
    ({"canDownloadFile": True, "file_id": "7", "name": "a.qdpx", "url": ""}, None, 200, "no_id", ACCESS + "7",
     "7_a.qdpx", "saved"),
    ({"canDownloadFile": True, "dataset_persistent_id": "D8"}, 200, None, "ok", None, "unknown.qdpx", "no_locator"),
    ({"canDownloadFile": True, "file_id": 0}, None, None, "no_id", None, "unknown.qdpx", "no_locator"),
    ({"canDownloadFile": True, "file_id": "0", "name": "z.qdpx"}, None, 200, "no_id", ACCESS + "0", "0_z.qdpx", "saved"),
    ({"canDownloadFile": True, "file_id": 11}, None, 200, "no_id", ACCESS + "11", "11_None", "saved"),
    ({"canDownloadFile": True, "file_id": 12, "name": ""}, None, 200, "no_id", ACCESS + "12", "12_", "saved"),
    ({"canDownloadFile": True, "url": U + "13"}, None, 200, "no_id", U + "13", "unknown.qdpx", "saved"),
    ({"canDownloadFile": 1, "name": "", "url": U + "14"}, None, 200, "no_id", U + "14", "unknown.qdpx", "saved"),
    ({"canDownloadFile": True, "file_id": 15, "name": "a.qdpx", "dataset_persistent_id": "D15"}, 404, 200,
     "http_error", ACCESS + "15", "15_a.qdpx", "saved"),
    ({"canDownloadFile": True, "url": U + "16"}, None, 403, "no_id", U + "16", "unknown.qdpx", "forbidden"),
    ({"canDownloadFile": True, "url": U + "17"}, None, 404, "no_id", U + "17", "unknown.qdpx", "http_error"),
    ({"canDownloadFile": True, "url": U + "18"}, None, "none", "no_id", U + "18", "unknown.qdpx", "fetch_failed"),
    ({"canDownloadFile": True, "dataset_persistent_id": "D19", "url": U + "19"}, "none", None, "transport_error",
     U + "19", "unknown.qdpx", "metadata_failed"),
    ({"canDownloadFile": True, "name": "c.qdpx", "url": U + "20"}, None, 204, "no_id", U + "20", "c.qdpx", "saved"),
    ({"canDownloadFile": True, "name": "../x.qdpx", "url": U + "21"}, None, None, "no_id", U + "21", "../x.qdpx",
     "unsafe_name"),
    ({"canDownloadFile": True, "file_id": 22, "name": "d/x.qdpx"}, None, None, "no_id", ACCESS + "22", "22_d/x.qdpx",
     "unsafe_name"),
    (7, None, None, "not_requested", None, None, "malformed_item"),
    ({"canDownloadFile": "0", "name": "..", "url": U + "24"}, None, None, "no_id", U + "24", "..", "unsafe_name"),
    ({"canDownloadFile": 0.0, "url": U + "25"}, None, None, "not_requested", None, None, "not_downloadable"),
    ({"canDownloadFile": [], "url": U + "26"}, None, None, "not_requested", None, None, "not_downloadable"),
]


def test_hit_outcomes(spark):
    searches = _searches(spark, [_search("hits")])
    body = _ok(len(HIT_CASES), [h for h, *_ in HIT_CASES])
    pages = _pages(spark, [_page("hits", 0, body)])
    meta, files = [], []
    for hit, m, f, _, url, _, _ in HIT_CASES:
        if m is not None:
            meta.append((BASE, hit["dataset_persistent_id"], T0, None if m == "none" else m, None))
        if f is not None and f != "none":
            files.append((url, "hits", T0, f, b"x" * (0 if f == 204 else 3), None))
        elif f == "none":
            files.append((url, "hits", T0, None, None, "timeout"))
    inputs = HarvestInputs(
        searches,
        pages,
        spark.createDataFrame(meta, SCHEMAS["metadata_responses"]),
        spark.createDataFrame(files, SCHEMAS["file_responses"]),
    )
    got = {r["pos"]: (r["metadata_state"], r["download_url"], r["file_name"], r["outcome"])
           for r in harvest_frames(inputs).ledger.collect()}
    want = {i: (state, url, name, outcome) for i, (_, _, _, state, url, name, outcome) in enumerate(HIT_CASES)}
    assert got == want
