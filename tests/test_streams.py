"""Streaming forms end equal to the batch harvest, whatever order the
response rows arrive in."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gleaner.sources.tables import read_table
from gleaner.streaming.hourly import run_hourly_responses
from gleaner.functions.http import MICROS_PER_HOUR
from tests import model

TABLES = ["page_responses", "metadata_responses", "file_responses"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _arriving(root, folder, chunks=3, seed=7):
    """Copy the response tables as folders of ``chunks`` files each, rows
    shuffled, so later attempts may arrive before earlier ones."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        order = list(range(table.num_rows))
        rng.shuffle(order)
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        size = max(1, -(-len(order) // chunks))
        for i in range(0, len(order), size):
            part = table.take(pa.array(order[i:i + size]))
            pq.write_table(part, os.path.join(folder, f"{name}.parquet", f"part-{i // size:03d}.parquet"))
    return folder


def test_hourly_counts(spark, tmp_path):
    arriving = _arriving(_root("odd"), str(tmp_path / "in"))
    got = {(r["service"], r["hour"], r["status_class"]): r["attempts"]
           for r in run_hourly_responses(spark, arriving, str(tmp_path / "state"), max_files_per_trigger=1).collect()}
    want = Counter()
    keys = {"page_responses": ("search", ["query_id", "page_start"]),
            "metadata_responses": ("metadata", ["base_url", "dataset_persistent_id"]),
            "file_responses": ("file", ["download_url"])}
    for name, (service, key) in keys.items():
        seen = set()
        for r in model.rows(_root("odd"), name):
            k = tuple(r[c] for c in key) + (r["fetched_at"],)
            if k in seen:
                continue
            seen.add(k)
            micros = int(r["fetched_at"].timestamp() * 1_000_000)
            hour = (micros // MICROS_PER_HOUR) * MICROS_PER_HOUR
            status = r["http_status"]
            cls = "none" if status is None else f"{status // 100}xx"
            want[(service, hour, cls)] += 1
    got_micros = {(s, int(h.timestamp() * 1_000_000), c): n for (s, h, c), n in got.items()}
    assert got_micros == dict(want)
