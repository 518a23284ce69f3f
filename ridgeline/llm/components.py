"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of its component, for every node that has a link.

    ``links`` has two columns of the same type. Each round ties every node's larger neighbours to
    its smallest one, then every node to the smallest of its smaller ones, until only stars are
    left; the rounds grow with the logarithm of the longest chain. Links of a node to itself are
    ignored. Each round is stored, so a lost executor costs no earlier round.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    edges, before = materialize(edges, "links"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()) != before:
        before = now
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.least("least", "node").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = materialize(small.union(least.toDF("node", "root")).distinct(), "links")
    return edges
