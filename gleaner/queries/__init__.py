"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
harvester's tables and returns one result DataFrame with a fixed schema.

The modules group them by what they read: ``catalog`` (a flat catalog
export), ``paging`` (searches and recorded search pages), ``hits`` (the
hits those pages hold), ``harvest`` (the whole harvest and its ledger),
``traffic`` (the recorded responses themselves), ``streams`` (the same
results kept current while responses arrive) and ``live`` (requests sent
over the network).
"""
