"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.versions import write_version


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest
    node it can reach: columns ``node``, ``component``.

    Alternating star contraction (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): each pass ties a node's neighbours to the
    smallest one, so the number of passes grows with the logarithm of the
    longest chain. Links stay in tables under ``folder``; a lost executor
    replays one pass. Nodes without links do not appear.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def signature(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    edges = write_version(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        folder,
        "pass=0",
    )
    seen, step = signature(edges), 0
    while True:
        step += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = write_version(large.where("u <> v").distinct(), folder, f"large={step}")
        low = smallest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.union(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        edges = write_version(small, folder, f"pass={step}")
        now = signature(edges)
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = now
