"""A plain-Python model of the harvest rules, run one request at a time.

It reads the same Parquet tables with pyarrow and walks each search the way
a single-threaded client would: page after page, hit after hit.  Tests
compare the Spark operators with it on small tables.
"""

from __future__ import annotations

import hashlib
import json
import math

import pyarrow.parquet as pq

DEFAULT_PER_PAGE = 50
ACCESS_PATH = "/api/access/datafile/"
FATAL = {"malformed_item", "metadata_failed", "fetch_failed", "http_error"}
USED = {"more", "last", "bad_total"}


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise DuplicateKey(k)
        out[k] = v
    return out


def parse(body):
    if body is None:
        return None, False
    try:
        return json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject), True
    except (ValueError, TypeError):
        return None, False


def _reject(name):
    raise ValueError(name)


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def latest(records, key):
    """Latest attempt per key by fetched_at, and distinct attempt counts."""
    best, seen = {}, {}
    for r in records:
        k = key(r)
        seen.setdefault(k, set()).add(r["fetched_at"])
        if k not in best or r["fetched_at"] > best[k]["fetched_at"]:
            best[k] = r
    return best, {k: len(v) for k, v in seen.items()}


def is_http_failure(status):
    return status is not None and 400 <= status <= 599


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v == int(v) and abs(v) < 1e15:
        return str(v)
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def page_state(resp, page_start, per_page):
    """(state, total_count, n_items, items) of one page response (or None)."""
    payload, ok = parse(resp["body"]) if resp is not None else (None, False)
    total_v = items = None
    if ok and isinstance(payload, dict) and isinstance(payload.get("data"), dict):
        total_v = payload["data"].get("total_count")
        items = payload["data"].get("items")
    total = int(total_v) if is_number(total_v) else None
    n_items = len(items) if isinstance(items, list) else None

    def result(state):
        return state, total, n_items, items if state in USED else None

    if resp is None or resp["http_status"] is None or is_http_failure(resp["http_status"]):
        return result("request_failed")
    if not ok or not isinstance(payload, dict):
        return result("malformed")
    if payload.get("status") != "OK":
        return result("api_error")
    if "data" in payload and not isinstance(payload["data"], dict):
        return result("malformed")
    data = payload.get("data", {})
    if not data.get("items", []):
        return result("empty")
    if not isinstance(data["items"], list):
        return result("malformed")
    if "total_count" in data and not is_number(data["total_count"]):
        return result("bad_total")
    if page_start + per_page >= data.get("total_count", 0):
        return result("last")
    return result("more")


def search_pages(root):
    searches = rows(root, "searches")
    best, _ = latest(rows(root, "page_responses"), lambda r: (r["query_id"], r["page_start"]))
    out = []
    for s in searches:
        per_page = s["per_page"] if s["per_page"] is not None else DEFAULT_PER_PAGE
        if per_page < 1:
            continue
        start = 0
        while True:
            state, total, n_items, items = page_state(best.get((s["query_id"], start)), start, per_page)
            out.append(dict(search=s, page_start=start, page_state=state, total_count=total,
                            n_items=n_items, kept=state in USED, items=items))
            if state != "more":
                break
            start += per_page
    return out


def hit_fields(search, page_start, pos, item):
    obj = isinstance(item, dict)
    get = item.get if obj else (lambda k, d=None: d)

    def truthy_text(k):
        v = get(k)
        return text(v) if v else None

    def as_text(k):
        return text(get(k)) if obj else None

    return dict(
        query_id=search["query_id"], page_start=page_start, pos=pos, is_object=obj,
        name=as_text("name"), dataset_name=as_text("dataset_name"),
        dataset_persistent_id=truthy_text("dataset_persistent_id"),
        file_id=truthy_text("file_id"), url=truthy_text("url"),
        can_download=bool(get("canDownloadFile", False)) if obj else False,
        base_url=search["base_url"], out_dir=search["out_dir"],
    )


def explode_items(root):
    hits = []
    for p in search_pages(root):
        if p["kept"]:
            for pos, item in enumerate(p["items"]):
                hits.append(hit_fields(p["search"], p["page_start"], pos, item))
    return hits


def unsafe(name):
    return name in (".", "..") or "/" in name or "\\" in name or "\x00" in name


def ledger(root):
    meta, _ = latest(rows(root, "metadata_responses"), lambda r: (r["base_url"], r["dataset_persistent_id"]))
    files, _ = latest(rows(root, "file_responses"), lambda r: r["download_url"])
    out = []
    for h in explode_items(root):
        r = dict(h, metadata_state=None, download_url=None, file_name=None, dest_path=None,
                 http_status=None, outcome=None, content=None)
        if not h["is_object"]:
            r["metadata_state"] = "not_requested"
            r["outcome"] = "malformed_item"
        elif not h["can_download"]:
            r["metadata_state"] = "not_requested"
            r["outcome"] = "not_downloadable"
        else:
            if h["dataset_persistent_id"] is None:
                r["metadata_state"] = "no_id"
            else:
                m = meta.get((h["base_url"], h["dataset_persistent_id"]))
                if m is None or m["http_status"] is None:
                    r["metadata_state"] = "transport_error"
                elif is_http_failure(m["http_status"]):
                    r["metadata_state"] = "http_error"
                else:
                    r["metadata_state"] = "ok"
            url = h["url"] or (h["base_url"] + ACCESS_PATH + h["file_id"] if h["file_id"] else None)
            r["download_url"] = url
            fid, name = h["file_id"], h["name"]
            fname = f"{fid}_{'None' if name is None else name}" if fid else (name or "unknown.qdpx")
            r["file_name"] = fname
            sep = "" if h["out_dir"].endswith("/") else "/"
            r["dest_path"] = h["out_dir"] + sep + fname
            if r["metadata_state"] == "transport_error":
                r["outcome"] = "metadata_failed"
            elif url is None:
                r["outcome"] = "no_locator"
            elif unsafe(fname):
                r["outcome"] = "unsafe_name"
            else:
                f = files.get(url)
                if f is None or f["http_status"] is None:
                    r["outcome"] = "fetch_failed"
                else:
                    r["http_status"] = f["http_status"]
                    if f["http_status"] == 403:
                        r["outcome"] = "forbidden"
                    elif is_http_failure(f["http_status"]):
                        r["outcome"] = "http_error"
                    else:
                        r["outcome"] = "saved"
                        r["content"] = f["content"] or b""
        r["fatal"] = r["outcome"] in FATAL
        out.append(r)
    return out


def stored_files(ledger_rows):
    """dest_path -> (winner row, n_saves): the last save in hit order wins."""
    out = {}
    for r in sorted(ledger_rows, key=lambda r: (r["query_id"], r["page_start"], r["pos"])):
        if r["outcome"] == "saved":
            n = out.get(r["dest_path"], (None, 0))[1]
            out[r["dest_path"]] = (r, n + 1)
    return out


def sha256(data):
    return hashlib.sha256(data or b"").hexdigest()


def ceil_div(a, b):
    return math.ceil(a / b)


def cut_at_failure(ledger_rows):
    """Per search, rows up to and including the first fatal one in (page_start, pos) order."""
    first = {}
    for r in ledger_rows:
        if r["fatal"]:
            k = (r["page_start"], r["pos"])
            if r["query_id"] not in first or k < first[r["query_id"]]:
                first[r["query_id"]] = k
    out = []
    for r in ledger_rows:
        f = first.get(r["query_id"])
        here = (r["page_start"], r["pos"])
        if f is None or here <= f:
            out.append(dict(r, stopped=f == here))
    return out


def summary(root, ledger_rows):
    """Per valid search: saves, hits, fatal hits and the state of its last page."""
    pages = search_pages(root)
    last = {}
    for p in pages:
        q = p["search"]["query_id"]
        if q not in last or p["page_start"] > last[q][0]:
            last[q] = (p["page_start"], p["page_state"])
    out = {}
    for s in rows(root, "searches"):
        per_page = s["per_page"] if s["per_page"] is not None else DEFAULT_PER_PAGE
        if per_page >= 1:
            out[s["query_id"]] = [0, 0, 0, last.get(s["query_id"], (None, None))[1]]
    for r in ledger_rows:
        out[r["query_id"]][0] += r["outcome"] == "saved"
        out[r["query_id"]][1] += 1
        out[r["query_id"]][2] += r["fatal"]
    return {k: tuple(v) for k, v in out.items()}
