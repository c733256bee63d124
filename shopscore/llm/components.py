"""Connected components of a link table, computed in the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscore.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``. Alternates two steps until nothing
    changes: every node links its larger neighbours, then its smaller ones, to
    the smallest id it knows. Each turns chains into stars, so a few passes
    suffice. Minima are combined before the shuffle and hot hubs are left to
    Spark's skew join. Each pass is checkpointed, so a lost executor costs at
    most one pass.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                          F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.union(smallest).distinct())
