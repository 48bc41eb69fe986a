"""Reports agree with plain-Python versions computed from the sequential
model, on tables with nulls, repeated rows and repeated keys."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from gleaner.queries import harvest, hits, traffic
from tests import model

ROOT = "odd"
FETCHED = {"fetch_failed", "forbidden", "http_error", "saved"}


def _root(name=ROOT):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def ledger():
    return model.ledger(_root())


@pytest.fixture(scope="module")
def pages():
    return model.search_pages(_root())


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def _status_fail(s):
    return s is not None and 400 <= s <= 599


def test_outcome_counts(spark, ledger):
    want = Counter((r["query_id"], r["outcome"]) for r in ledger)
    assert _as_set(harvest.outcome_counts(spark, _root())) == sorted((q, o, n) for (q, o), n in want.items())


def test_host_outcome_rates(spark, ledger):
    per = Counter((r["base_url"], r["outcome"]) for r in ledger)
    tot = Counter(r["base_url"] for r in ledger)
    got = {(r[0], r[1]): (r[2], r[3]) for r in harvest.host_outcome_rates(spark, _root()).collect()}
    assert set(got) == set(per)
    for k, n in per.items():
        assert got[k][0] == n and abs(got[k][1] - n / tot[k[0]]) < 1e-12


def test_path_collisions(spark, ledger):
    groups = defaultdict(list)
    for r in ledger:
        if r["outcome"] == "saved":
            groups[r["dest_path"]].append(r)
    want = []
    for p, rs in groups.items():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r["query_id"], r["page_start"], r["pos"]))
            want.append((p, len(rs), len({r["download_url"] for r in rs}), first["query_id"], first["page_start"], first["pos"]))
    assert _as_set(harvest.path_collisions(spark, _root())) == sorted(want)


def test_dataset_coverage_and_forbidden(spark, ledger):
    cov = defaultdict(lambda: [0, 0, 0])
    forb = defaultdict(lambda: [None, 0, 0])
    for r in ledger:
        if r["is_object"] and r["dataset_persistent_id"] is not None:
            c = cov[(r["base_url"], r["dataset_persistent_id"])]
            c[0] += 1
            c[1] += r["outcome"] != "not_downloadable"
            c[2] += r["outcome"] == "saved"
        f = forb[(r["base_url"], r["dataset_persistent_id"])]
        if r["dataset_name"] is not None and (f[0] is None or r["dataset_name"].encode() > f[0].encode()):
            f[0] = r["dataset_name"]
        f[1] += r["outcome"] == "forbidden"
        f[2] += r["outcome"] == "saved"
    want_cov = sorted((b, d, h, dl, s, dl > 0 and s == dl) for (b, d), (h, dl, s) in cov.items())
    assert _as_set(harvest.dataset_coverage(spark, _root())) == want_cov
    want_forb = [(b, d, n, fb, s) for (b, d), (n, fb, s) in forb.items() if fb > 0]
    got = [tuple(r) for r in harvest.forbidden_datasets(spark, _root()).collect()]
    assert sorted(got, key=str) == sorted(want_forb, key=str)


def test_retry_candidates_and_empty_saves(spark, ledger):
    want_retry = sorted((r["query_id"], r["page_start"], r["pos"], r["outcome"], r["http_status"], r["download_url"],
                         r["dest_path"]) for r in ledger if r["outcome"] in ("fetch_failed", "metadata_failed", "http_error"))
    assert _as_set(harvest.retry_candidates(spark, _root())) == want_retry
    want_empty = sorted((r["query_id"], r["page_start"], r["pos"], r["download_url"], r["dest_path"], r["http_status"])
                        for r in ledger if r["outcome"] == "saved" and not r["content"])
    assert _as_set(harvest.empty_saves(spark, _root())) == want_empty


def test_summary_bytes_and_requests(spark, ledger, pages):
    summary = model.summary(_root(), ledger)
    got = {r[0]: tuple(r[1:]) for r in harvest.harvest_summary(spark, _root()).collect()}
    assert got == summary
    files = model.stored_files(ledger)
    want = {q: [0, 0, 0, 0] for q in summary}
    for r in ledger:
        if r["outcome"] == "saved":
            want[r["query_id"]][0] += 1
            want[r["query_id"]][1] += len(r["content"])
    for w, _ in files.values():
        want[w["query_id"]][2] += 1
        want[w["query_id"]][3] += len(w["content"])
    got = {r[0]: list(r[1:]) for r in harvest.saved_bytes_per_search(spark, _root()).collect()}
    assert got == want
    req = {q: [0, 0, set(), 0] for q in summary}
    for p in pages:
        req[p["search"]["query_id"]][0] += 1
    for r in ledger:
        if r["metadata_state"] in ("ok", "http_error", "transport_error"):
            req[r["query_id"]][1] += 1
            req[r["query_id"]][2].add(r["dataset_persistent_id"])
        req[r["query_id"]][3] += r["outcome"] in FETCHED
    want_req = sorted((q, a, b, len(c), d, a + b + d) for q, (a, b, c, d) in req.items())
    assert _as_set(harvest.request_counts(spark, _root())) == want_req


def test_content_duplicates(spark, ledger):
    by_hash = defaultdict(set)
    size = {}
    for p, (w, _) in model.stored_files(ledger).items():
        h = hashlib.sha256(w["content"]).hexdigest()
        by_hash[h].add(p)
        size[h] = len(w["content"])
    want = sorted((h, size[h], len(ps), sorted(ps, key=lambda s: s.encode())) for h, ps in by_hash.items() if len(ps) >= 2)
    got = sorted((r[0], r[1], r[2], list(r[3])) for r in harvest.content_duplicates(spark, _root()).collect())
    assert got == want


def test_fetch_plan_missing_and_orphans(spark, ledger, pages):
    plan = Counter()
    searches_per = defaultdict(set)
    for r in ledger:
        if (r["is_object"] and r["can_download"] and r["metadata_state"] != "transport_error"
                and r["download_url"] is not None and r["outcome"] != "unsafe_name"):
            plan[r["download_url"]] += 1
            searches_per[r["download_url"]].add(r["query_id"])
    assert _as_set(hits.fetch_plan(spark, _root())) == sorted((u, n, len(searches_per[u])) for u, n in plan.items())
    recorded_pages = {(r["query_id"], r["page_start"]) for r in model.rows(_root(), "page_responses")}
    recorded_meta = {(r["base_url"], r["dataset_persistent_id"]) for r in model.rows(_root(), "metadata_responses")}
    file_rows = model.rows(_root(), "file_responses")
    recorded_files = {r["download_url"] for r in file_rows}
    wanted_meta = {(r["base_url"], r["dataset_persistent_id"]) for r in ledger
                   if r["is_object"] and r["can_download"] and r["dataset_persistent_id"] is not None}
    want = set()
    for p in pages:
        k = (p["search"]["query_id"], p["page_start"])
        if k not in recorded_pages:
            want.add(("page", k[0], k[1], None, None, None))
    for b, d in wanted_meta - recorded_meta:
        want.add(("metadata", None, None, b, d, None))
    for u in set(plan) - recorded_files:
        want.add(("file", None, None, None, None, u))
    got = {tuple(r) for r in harvest.missing_responses(spark, _root()).collect()}
    assert got == want
    orphans = defaultdict(dict)
    for r in file_rows:
        if r["download_url"] not in plan:
            orphans[r["download_url"]][r["fetched_at"]] = r["http_status"]
    want_orphans = sorted((u, len(a), max(a).replace(tzinfo=None), a[max(a)]) for u, a in orphans.items())
    assert _as_set(harvest.orphan_responses(spark, _root())) == want_orphans


def test_hit_reports(spark, ledger):
    objs = [r for r in ledger if r["is_object"]]
    disc = defaultdict(list)
    for r in objs:
        if r["file_id"] is not None:
            disc[(r["base_url"], r["file_id"])].append(r)
    want = []
    for (b, f), rs in disc.items():
        first = min(rs, key=lambda r: (r["query_id"], r["page_start"], r["pos"]))
        want.append((b, f, first["name"], first["dataset_persistent_id"], len(rs), len({r["query_id"] for r in rs}),
                     any(r["can_download"] for r in rs)))
    assert _as_set(hits.discovered_files(spark, _root())) == sorted(want)
    names = Counter(r["name"] for r in objs if r["name"])
    top = sorted(names.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    assert [tuple(r) for r in hits.top_file_names(spark, _root()).collect()] == [
        (i + 1, n, c) for i, (n, c) in enumerate(top)]
    rep = defaultdict(list)
    for r in objs:
        if r["file_id"] is not None:
            rep[(r["query_id"], r["file_id"])].append((r["page_start"], r["pos"]))
    want_rep = sorted((q, f, len(v), min(v)[0], min(v)[1], max(v)[0], max(v)[1]) for (q, f), v in rep.items() if len(v) >= 2)
    assert _as_set(hits.repeated_hits(spark, _root())) == want_rep
    urls = defaultdict(list)
    for r in objs:
        if r["can_download"] and r["download_url"] is not None:
            urls[r["download_url"]].append(r["query_id"])
    want_urls = sorted((u, len(set(qs)), len(qs), sorted(set(qs), key=lambda s: s.encode()))
                       for u, qs in urls.items() if len(set(qs)) >= 2)
    got_urls = sorted((r[0], r[1], r[2], list(r[3])) for r in hits.shared_urls(spark, _root()).collect())
    assert got_urls == want_urls
    states = defaultdict(lambda: [0, set()])
    for r in ledger:
        s = states[(r["base_url"], r["metadata_state"])]
        s[0] += 1
        if r["dataset_persistent_id"] is not None:
            s[1].add(r["dataset_persistent_id"])
    assert _as_set(hits.metadata_state_counts(spark, _root())) == sorted(
        (b, m, n, len(d)) for (b, m), (n, d) in states.items())
    est = {r[0]: (r[1], r[2]) for r in hits.approx_distinct_datasets(spark, _root()).collect()}
    exact = defaultdict(lambda: [set(), 0])
    for r in objs:
        if r["dataset_persistent_id"] is not None:
            exact[r["base_url"]][0].add(r["dataset_persistent_id"])
            exact[r["base_url"]][1] += 1
    assert set(est) == set(exact)
    for b, (ds, n) in exact.items():
        assert est[b][1] == n and abs(est[b][0] - len(ds)) <= 0.03 * len(ds)


def test_traffic(spark):
    rows = model.rows(_root(), "file_responses")
    distinct = {(r["download_url"], r["fetched_at"]): r for r in rows}
    stats = defaultdict(lambda: [0, Counter(), 0, 0, 0, 0])
    for (url, _), r in distinct.items():
        host = url.split("://", 1)[1]
        for sep in "/?":
            host = host.split(sep, 1)[0]
        s = stats[host]
        s[0] += 1
        s[1][url] += 1
        st = r["http_status"]
        s[2] += st is None
        s[3] += st is not None and 400 <= st <= 499
        s[4] += st is not None and 500 <= st <= 599
        s[5] += len(r["content"] or b"")
    want = sorted((h, a, len(u), nr, ce, se, sum(1 for n in u.values() if n >= 2), b)
                  for h, (a, u, nr, ce, se, b) in stats.items())
    assert _as_set(traffic.fetch_attempt_stats(spark, _root())) == want
    got_q = {r[0]: r for r in traffic.approx_file_size_quantiles(spark, _root()).collect()}
    sizes = defaultdict(list)
    for r in distinct.values():
        if r["http_status"] == 200 and r["content"] is not None:
            sizes[r["download_url"].split("://", 1)[1].split("/", 1)[0].split("?", 1)[0]].append(len(r["content"]))
    assert set(got_q) == set(sizes)
    for h, ls in sizes.items():
        ls.sort()
        assert got_q[h][1] == len(ls)
        for value, q in zip(got_q[h][2:], (0.5, 0.9, 0.99)):
            ranks = [i + 1 for i, v in enumerate(ls) if v == value]
            assert ranks and any(abs(rk / len(ls) - q) <= 0.01 + 1 / len(ls) for rk in ranks)
