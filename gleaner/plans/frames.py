"""The harvest as one lazy DataFrame plan over recorded responses.

These builders send no requests and store no files (decoded pages are
checkpointed once): they describe the ledger and its derived tables so that reports can be computed straight from the recorded
tables.  The stored, restartable job that also writes files is
``gleaner.plans.job.HarvestJob``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gleaner.operators.items import explode_pages, with_download_fields
from gleaner.operators.ledger import classify_outcomes, count_saved, latest_per_path
from gleaner.operators.metadata import check_metadata
from gleaner.operators.pages import requested_pages
from gleaner.operators.searches import valid_searches
from gleaner.sources.replay import latest_file_responses, latest_metadata_responses
from gleaner.sources.tables import HarvestInputs


@dataclass
class HarvestFrames:
    pages: DataFrame  # requested pages, decoded
    hits: DataFrame  # hits with download fields
    checked: DataFrame  # hits with metadata_state
    ledger: DataFrame  # one outcome per hit, with context columns

    def summary(self, searches: DataFrame) -> DataFrame:
        return count_saved(valid_searches(searches), self.ledger, self.pages)

    def files(self) -> DataFrame:
        return latest_per_path(self.ledger)


def hits_of(inputs: HarvestInputs) -> DataFrame:
    """Hits of the kept pages with their download fields."""
    pages = requested_pages(inputs.searches, inputs.page_responses)
    return with_download_fields(explode_pages(pages))


def checked_hits(inputs: HarvestInputs) -> DataFrame:
    """Hits with their metadata state from the recorded metadata responses."""
    return check_metadata(hits_of(inputs), latest_metadata_responses(inputs.metadata_responses))


def harvest_frames(inputs: HarvestInputs, with_hash: bool = False) -> HarvestFrames:
    """The whole replayed harvest as lazy DataFrames.

    ``with_hash`` computes each chosen download's SHA-256 in the scan of the
    file responses (needed for stored-file reports only).
    """
    pages = requested_pages(inputs.searches, inputs.page_responses)
    hits = with_download_fields(explode_pages(pages))
    checked = check_metadata(hits, latest_metadata_responses(inputs.metadata_responses))
    ledger = classify_outcomes(checked, latest_file_responses(inputs.file_responses, with_hash=with_hash))
    return HarvestFrames(pages=pages, hits=hits, checked=checked, ledger=ledger)
