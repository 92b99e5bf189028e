"""Connected components of router graphs, by iterated minimum-label propagation.

Each round joins edges with the current labels and keeps, per node, the
smallest label among itself and its neighbours, then jumps once along the
labels (a node also takes its label's label), which shortens long chains;
only labels in use that moved on take part in the jump, so no join grows with
a component's size on both sides.  Rounds stop when no label changes.  Labels are node addresses, so a
component's label is its smallest address.  Each round's labels are
written to the shared checkpoint folder and read back, so the plan stays one round
long however many rounds a wide component needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopdelta.session import saved


def connected_components(
    edges: DataFrame, nodes: DataFrame, group: list[str] | None = None, node: str = "ip"
) -> DataFrame:
    """Component label and size of every node.

    ``edges`` has ``group..., src, dst`` (undirected), ``nodes`` has
    ``group...`` and the column that ``node`` names.  Components never cross
    groups.  Returns ``group..., node, component, size``.
    """
    group = group or []
    both = saved(
        edges.select(*group, F.col("src").alias("a"), F.col("dst").alias("b"))
        .union(edges.select(*group, "dst", "src"))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        "edges",
    )
    labels = saved(nodes.select(*group, node).distinct().withColumn("label", F.col(node)), "labels")
    changed = True
    while changed:
        offers = (
            both.join(labels.select(*group, F.col(node).alias("b"), F.col("label").alias("offer")), on=[*group, "b"])
            .groupBy(*group, F.col("a").alias(node))
            .agg(F.min("offer").alias("offer"))
        )
        moved = labels.join(offers, on=[*group, node], how="left").select(
            *group, node, F.least("label", "offer").alias("label"), F.col("label").alias("before")
        )
        onward = (
            moved.select(*group, "label")
            .distinct()
            .join(moved.select(*group, F.col(node).alias("label"), F.col("label").alias("onward")), [*group, "label"])
            .where(F.col("onward") < F.col("label"))
        )
        moved = saved(
            moved.join(onward, on=[*group, "label"], how="left").select(
                *group, node, F.least("label", "onward").alias("label"), "before"
            ),
            "labels",
        )
        changed = not moved.where(F.col("label") != F.col("before")).isEmpty()
        labels = moved.select(*group, node, "label")
    sizes = labels.groupBy(*group, "label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on=[*group, "label"]).select(*group, node, F.col("label").alias("component"), "size")


def core_levels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``ip``, ``degree`` and ``core`` of every node of an undirected graph.

    ``core`` is the largest k for which a node belongs to a set of nodes with at least k
    neighbours each within the set.  Nodes start at their degree and fall, round by
    round, to the largest k that k of their neighbours still have; where no node falls any
    more, that is the core.  Neighbours are counted by level before they meet, so a
    hub is no heavier than the number of levels.  Every round is written and read back.
    """
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = saved(pairs.union(pairs.select("dst", "src")).distinct(), "edges")
    degrees = both.groupBy(F.col("src").alias("ip")).agg(F.count(F.lit(1)).alias("degree"))
    levels = saved(degrees.select("ip", F.col("degree").alias("core")), "levels")
    higher = Window.partitionBy("ip").orderBy(F.desc("level"))
    while True:
        counts = (
            both.join(levels.select(F.col("ip").alias("dst"), F.col("core").alias("level")), "dst")
            .groupBy(F.col("src").alias("ip"), "level")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        reached = counts.select("ip", F.least("level", F.sum("n").over(higher)).alias("core")).groupBy("ip").agg(F.max("core").alias("now"))
        fallen = levels.join(reached, "ip").select("ip", F.least("core", "now").alias("core"), F.col("core").alias("before"))
        moved = saved(fallen, "levels")
        levels = moved.select("ip", "core")
        if moved.where(F.col("core") < F.col("before")).isEmpty():
            break
    known = degrees.join(levels, "ip")
    return nodes.select("ip").distinct().join(known, "ip", "left").select(
        "ip", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )
