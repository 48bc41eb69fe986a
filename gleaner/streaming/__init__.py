"""Streaming forms of the harvest: decoded pages, the ledger, the summary and
hourly traffic counts kept current while recorded responses arrive."""
