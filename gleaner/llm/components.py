"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.sources.storage import new_run_folder, write_stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, long ids);
    a component is named after its smallest node.

    Alternates two steps until the edges stop changing: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  The
    graph shrinks to stars in a logarithmic number of rounds; a node with very
    many links is only ever aggregated, never gathered.  Loops and repeated
    links are allowed.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct()
    edges, before, turn = write_stage(edges, f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        both = edges.select("v", "m").union(edges.select("m", "v"))
        low = both.groupBy("v").agg(F.least(F.min("m"), F.col("v")).alias("low"))
        large = both.join(low, "v").where("m > v").select(F.col("m").alias("v"), F.col("low").alias("m")).distinct()
        low = large.groupBy("v").agg(F.min("m").alias("low"))
        small = large.join(low, "v").select(
            F.explode(F.array(F.struct("v", F.col("low").alias("m")), F.struct(F.col("m").alias("v"), F.col("low").alias("m")))).alias("e")
        )
        edges = write_stage(small.select("e.*").where("v <> m").distinct(), f"{folder}/{turn}")
    tops = edges.select(F.col("m").alias("node")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("m").alias("component")).union(tops.select("node", F.col("node").alias("component")))
