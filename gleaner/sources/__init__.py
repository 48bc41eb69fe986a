"""Inputs and network boundaries: table readers, recorded-response replay,
live HTTP transport run on executors, and the file sink."""

from gleaner.sources.tables import (
    SCHEMAS,
    HarvestInputs,
    read_table,
    load_inputs,
    conform,
)
from gleaner.sources.replay import (
    latest_attempts,
    latest_page_responses,
    latest_metadata_responses,
    latest_file_responses,
    ReplayTransport,
)

__all__ = [name for name in dir() if not name.startswith("_")]
