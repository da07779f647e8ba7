"""Connected components of a bipartite graph by iterated min-label exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import shared_dir


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``right`` id in its component.

    ``edges`` holds (left, right) links.  Each round sends right labels to the
    left nodes (min per left node) and back (min per right node); both are
    aggregations combined map-side, so a node with many links costs one
    partial minimum per task.  A right node's label is itself a right node of
    the same component, so each round also jumps to the label's label, which
    halves long chains instead of walking them.  Rounds continue until no
    label changes; each round's labels are checkpointed so the plan does not
    grow.  Returns (left labels, right labels) as (id, component) frames.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct() \
        .checkpoint(eager=True)
    labels = links.select("r").distinct().withColumn("c", F.col("r")).checkpoint(eager=True)
    while True:
        left_labels = links.join(labels, "r").groupBy("l").agg(F.min("c").alias("c"))
        stepped = links.join(left_labels, "l").groupBy("r").agg(F.min("c").alias("c"))
        hop = stepped.select(F.col("r").alias("c"), F.col("c").alias("c2"))
        new = (stepped.join(hop, "c", "left")
               .select("r", F.least(F.col("c"), F.coalesce(F.col("c2"), F.col("c"))).alias("c"))
               .checkpoint(eager=True))
        changed = new.join(labels.withColumnRenamed("c", "old"), "r") \
            .where(F.col("c") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    left_final = links.join(labels, "r").groupBy("l").agg(F.min("c").alias("c"))
    return (left_final.select(F.col("l").alias("id"), F.col("c").alias("component")),
            labels.select(F.col("r").alias("id"), F.col("c").alias("component")))
