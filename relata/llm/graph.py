"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import shared_dir


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node connected to each node.

    ``links`` holds two columns of comparable node ids.  In each round a node
    takes the smallest root among its neighbours and then that root's own
    root, so long chains shorten geometrically.  Minimums are combined before
    the shuffle, and a join only ever has one row per node on its second
    side, so a node with very many links is split by adaptive execution.
    Rounds end when no root changes; each is checkpointed in the shared
    folder, so a lost executor repeats one round at most.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.union(both.select("other", "node")).distinct().checkpoint()
    roots = both.groupBy("node").agg(F.min("other").alias("root")) \
        .select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = (both.join(roots.select(F.col("node").alias("other"), F.col("root").alias("near")), "other")
                .groupBy("node").agg(F.min("near").alias("near")))
        stepped = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        hop = roots.select(F.col("node").alias("new"), F.col("root").alias("hop"))
        moved = stepped.join(hop, "new").select("node", "root", F.least("new", "hop").alias("new")).checkpoint()
        roots = moved.select("node", F.col("new").alias("root"))
        if moved.where("new != root").isEmpty():
            return roots
