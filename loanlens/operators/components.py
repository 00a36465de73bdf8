"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.config import reliable_checkpoint


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reachable.

    Every node carries a label, the smallest node it knows of. In each round

    1. a node takes the smallest label among its neighbours;
    2. a node that serves as label takes the smallest label that any node under
       it saw, so whole groups are joined and not only the nodes at their border;
    3. every node takes its label's own label.

    A chain of n links takes about log2(n) rounds, in whatever order its nodes
    are numbered. The aggregations are reduced before the shuffle, so a node with
    very many links costs no more than its links. ``keep`` writes a table to
    shared storage and returns the written one. Rounds end when no label
    changes. Links to NULL are ignored.
    """
    links = links.where("a is not null and b is not null")
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("seen"))
        stepped = keep(labels.join(seen, "node").select("node", F.least("label", "seen").alias("step"), F.col("label").alias("before")))
        if stepped.where("step < before").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        under = stepped.groupBy(F.col("before").alias("node")).agg(F.min("step").alias("lowest"))
        joined = keep(stepped.join(under, "node", "left").select("node", F.least("step", "lowest").alias("label")))
        onward = joined.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = keep(joined.join(onward, "label").select("node", F.col("next").alias("label")))
