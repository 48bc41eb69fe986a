"""The incremental rerun and the catalog harvest agree with the model."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from gleaner.queries import harvest
from tests import model

TABLES = ["page_responses", "metadata_responses", "file_responses"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _key(r):
    return (r["query_id"], r["page_start"], r["pos"])


def test_ledger_upsert(spark, scratch_dir):
    root = _root("odd")
    cutoff = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    early = os.path.join(scratch_dir, "early")
    os.makedirs(early)
    pq.write_table(pq.read_table(os.path.join(root, "searches.parquet")), os.path.join(early, "searches.parquet"))
    for name in TABLES:
        table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        pq.write_table(table.filter(pc.less(table["fetched_at"], cutoff)), os.path.join(early, f"{name}.parquet"))
    cols = ["outcome", "http_status", "download_url", "dest_path"]
    first = {_key(r): tuple(r[c] for c in cols) for r in model.ledger(early)}
    final = {_key(r): tuple(r[c] for c in cols) for r in model.ledger(root)}
    want = sorted(k + v + (k not in first or first[k] != v,) for k, v in final.items())
    got = sorted(tuple(r) for r in harvest.ledger_upsert(spark, root, cutoff).collect())
    assert got == want
    assert any(not row[-1] for row in want) and any(row[-1] for row in want)
