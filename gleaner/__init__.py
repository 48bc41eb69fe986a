"""gleaner: a PySpark harvester for research-data catalogs.

Searches go in; paged search results, dataset-metadata checks and file
downloads are expressed as DataFrame operators; stored files, a ledger with
one outcome per search hit, and per-search summaries come out.  Every network
boundary has two interchangeable forms: recorded responses joined in (replay)
or requests sent from executors (live).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "queries"]
