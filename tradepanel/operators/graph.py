"""Connected components of an undirected graph, as iterated Spark joins.

Every vertex starts with its own id as label.  Each round (1) takes, for every
vertex, the smallest label among itself and its neighbours, and (2) jumps
pointers: a vertex adopts the label of the vertex its label names.  Labels
only decrease and the smallest id of a component spreads along every path,
so at the fixed point each vertex carries the smallest id of its component.
The rounds end when no label changes; pointer jumping keeps them few on long
chains.

Each round is a join of the edge list with the labels plus map-side-combined
``min`` aggregations, so a hub vertex is handled by adaptive skew-join
splitting and partial aggregation rather than by one task.  The labels are
checkpointed every round, which cuts the lineage and lets a lost executor
recompute at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.sources.storage import shared_dir


def connected_components(edges: DataFrame, groups=(), src: str = "src", dst: str = "dst") -> DataFrame:
    """``(*groups, vertex, component)`` where ``component`` is the smallest vertex id.

    ``edges`` holds undirected edges ``(*groups, src, dst)``; each group
    (for example a year) is a separate graph.  Vertices are the ends of the
    edges.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    g = list(groups)
    e = edges.select(*g, F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both = e.union(e.select(*g, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    labels = both.select(*g, F.col("a").alias("v")).distinct().withColumn("label", F.col("v"))
    labels = labels.checkpoint(eager=True)

    while True:
        # Smallest label among the neighbours of each vertex.
        nbr = (
            both.join(labels.select(*g, F.col("v").alias("a"), "label"), [*g, "a"])
            .groupBy(*g, F.col("b").alias("v"))
            .agg(F.min("label").alias("nbr_label"))
        )
        stepped = labels.join(nbr, [*g, "v"], "left").select(
            *g,
            "v",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("nbr_label", "label")).alias("label"),
        )
        # Pointer jumping: adopt the label of the vertex named by the label.
        hop = stepped.select(*g, F.col("v").alias("label"), F.col("label").alias("hop_label"))
        jumped = stepped.join(hop, [*g, "label"], "left").select(
            *g, "v", "old", F.least("label", F.coalesce("hop_label", "label")).alias("label")
        )
        jumped = jumped.checkpoint(eager=True)
        # The previous label travels with each vertex, so the test for change
        # reads the checkpoint once instead of joining the old labels back.
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            return labels.select(*g, F.col("v").alias("vertex"), F.col("label").alias("component"))
