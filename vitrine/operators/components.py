"""Connected components of records linked through shared attribute values.

Records that share a value are connected to that value's group rather than
to each other, so a value held by millions of records adds one edge per
record instead of one per pair.  Every record starts with its own id as its
label, and each round makes three steps:

1. every group takes the smallest label among its members and offers it to them;
2. a record whose label fell also offers the new label to the record that was
   its old label;
3. every record takes its label's own label.

Labels are always members of the record's component and never grow.  When a
round changes nothing, every component carries its smallest member.  A chain
of n links settles in about log n rounds whatever the order of its ids, and
the rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import written


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Smallest node id of each node's component, for every node in ``memberships``.

    ``memberships`` has one row per (node, group) link; a node without any
    group should appear with a NULL group to be kept as a singleton.  The
    labels are written to the shared work folder each round, so the plan does
    not grow and a lost executor costs one round at most.
    """
    links = memberships.select(F.col(node).alias("_node"), F.col(group).alias("_group"))
    edges = written(links.where("_group IS NOT NULL").distinct(), "links")
    labels = written(links.select("_node").distinct().withColumn("_label", F.col("_node")), "labels")
    while True:
        offered = (edges.join(labels, "_node").groupBy("_group").agg(F.min("_label").alias("_least"))
                   .join(edges, "_group").groupBy("_node").agg(F.min("_least").alias("_least")))
        stepped = written(
            labels.join(offered, "_node", "left")
            .select("_node", F.col("_label").alias("_old"), F.least("_label", "_least").alias("_label")),
            "labels")
        passed_on = (stepped.where("_label < _old").groupBy(F.col("_old").alias("_node"))
                     .agg(F.min("_label").alias("_least")))
        hooked = stepped.join(passed_on, "_node", "left").select(
            "_node", "_old", F.least("_label", "_least").alias("_label"))
        parents = hooked.select(F.col("_node").alias("_label"), F.col("_label").alias("_least"))
        labels = written(
            hooked.join(parents, "_label", "left")
            .select("_node", "_old", F.least("_label", "_least").alias("_label")),
            "labels")
        if labels.where("_label < _old").isEmpty():
            return labels.select(F.col("_node").alias(node), F.col("_label").alias("label"))
        labels = labels.drop("_old")
