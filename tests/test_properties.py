"""Properties of the harvest that hold for any input: the result does not
depend on how the input is partitioned or ordered, every hit has exactly
one ledger row, and stored paths never outnumber saves."""

import os

import pytest
from pyspark.sql import functions as F

from gleaner.plans.frames import harvest_frames
from gleaner.sources.tables import HarvestInputs, load_inputs

COLS = ["query_id", "page_start", "pos", "metadata_state", "download_url", "dest_path", "http_status", "outcome"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _rows(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.select(*COLS).collect())


def _reshuffled(inputs, n, seed):
    def shuffle(df):
        return df.withColumn("_r", F.rand(seed)).repartition(n).sortWithinPartitions("_r").drop("_r")

    return HarvestInputs(
        shuffle(inputs.searches),
        shuffle(inputs.page_responses),
        shuffle(inputs.metadata_responses),
        shuffle(inputs.file_responses),
    )


@pytest.fixture(scope="module")
def odd(spark):
    inputs = load_inputs(spark, _root("odd"))
    return inputs, harvest_frames(inputs)


@pytest.mark.parametrize("n,seed", [(1, 1), (5, 2), (13, 3)])
def test_ledger_does_not_depend_on_partitioning(spark, odd, n, seed):
    inputs, frames = odd
    assert _rows(harvest_frames(_reshuffled(inputs, n, seed)).ledger) == _rows(frames.ledger)


def test_one_ledger_row_per_hit(odd):
    _, frames = odd
    assert frames.ledger.count() == frames.hits.count()
    assert frames.ledger.groupBy("query_id", "page_start", "pos").count().filter("count > 1").count() == 0


def test_paths_never_outnumber_saves(odd):
    _, frames = odd
    saved = frames.ledger.filter(F.col("outcome") == "saved")
    files = frames.files()
    assert files.count() <= saved.count()
    assert files.agg(F.sum("n_saves")).first()[0] == saved.count()


def test_summary_counts_match_ledger(odd, spark):
    inputs, frames = odd
    summary = frames.summary(inputs.searches)
    totals = summary.agg(F.sum("total_processed"), F.sum("n_hits")).first()
    assert totals[0] == frames.ledger.filter(F.col("outcome") == "saved").count()
    assert totals[1] == frames.ledger.count()
