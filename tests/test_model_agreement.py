"""The Spark operators agree with the one-request-at-a-time model."""

import os

import pytest

from gleaner.operators.items import explode_items
from gleaner.operators.pages import search_pages
from gleaner.plans.frames import harvest_frames
from gleaner.sources.tables import load_inputs
from tests import model

ROOTS = ["sf0.001", "odd", "sf0.01"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("root", ROOTS)
def test_search_pages(spark, root):
    inputs = load_inputs(spark, _root(root))
    got = sorted(tuple(r) for r in search_pages(inputs.searches, inputs.page_responses).collect())
    want = sorted(
        (p["search"]["query_id"], p["page_start"], p["page_state"], p["total_count"], p["n_items"], p["kept"])
        for p in model.search_pages(_root(root))
    )
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_explode_items(spark, root):
    inputs = load_inputs(spark, _root(root))
    cols = ["query_id", "page_start", "pos", "is_object", "name", "dataset_name", "dataset_persistent_id",
            "file_id", "url", "can_download", "base_url", "out_dir"]
    got = sorted(tuple(r[c] for c in cols) for r in explode_items(inputs.searches, inputs.page_responses).collect())
    want = sorted(tuple(h[c] for c in cols) for h in model.explode_items(_root(root)))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("root", ROOTS)
def test_ledger(spark, root):
    inputs = load_inputs(spark, _root(root))
    cols = ["query_id", "page_start", "pos", "file_id", "name", "metadata_state", "download_url",
            "file_name", "dest_path", "http_status", "outcome", "fatal"]
    got = sorted(tuple(r[c] for c in cols) for r in harvest_frames(inputs).ledger.select(*cols).collect())
    want = sorted(tuple(h[c] for c in cols) for h in model.ledger(_root(root)))
    assert got == want
