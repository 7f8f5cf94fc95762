"""Connected components of a bipartite graph, by minimum labels with shortcuts.

Nodes are linked through shared attribute values (for example two artist ids
that carry the same normalized name).  Each round, every attribute value
takes the smallest label among its nodes, every node and the node that its
label names take the smallest label offered to them, and each label is then
replaced by its own label's label.  Rounds grow with the logarithm of the
longest chain; the loop ends when no label changes.  All steps are distributed
aggregations and joins; the labels are written to the shared checkpoint folder
each round, so the plan does not grow with the number of rounds and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import discard, materialize


def components(nodes: DataFrame, links: DataFrame, node: str, value: str) -> DataFrame:
    """``(node, component, component_size)``: the component is its smallest node.

    ``nodes`` holds every node once (column ``node``); ``links`` holds
    ``(node, value)`` pairs.  Nodes without links form components of one.
    """
    spark = nodes.sparkSession
    links, links_folder = materialize(links.select(node, value).distinct(), "graph-links")
    labels, folder = materialize(nodes.select(node, F.col(node).alias("label")), "graph-labels")
    changed = True
    while changed:
        per_value = links.join(labels, node).groupBy(value).agg(F.min("label").alias("vlabel"))
        offered = (links.join(per_value, value).groupBy(node).agg(F.min("vlabel").alias("offer"))
                   .join(labels, node).where(F.col("offer") < F.col("label")))
        lower = (offered.select(F.explode(F.array(node, "label")).alias(node), "offer")
                 .groupBy(node).agg(F.min("offer").alias("offer")))
        stepped, stepped_folder = materialize(labels.join(lower, node, "left").select(
            node, F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.col("offer").isNotNull().alias("_moved")), "graph-labels")
        changed = bool(stepped.where("_moved").head(1))
        discard(spark, folder)
        labels, folder = stepped.drop("_moved"), stepped_folder
        if changed:
            parents = labels.select(F.col(node).alias("label"), F.col("label").alias("_root"))
            labels, jumped_folder = materialize(
                labels.join(parents, "label").select(node, F.col("_root").alias("label")), "graph-labels")
            discard(spark, folder)
            folder = jumped_folder
    discard(spark, links_folder)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"),
                                              "component_size")
