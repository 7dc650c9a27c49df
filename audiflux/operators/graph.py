"""Connected components by alternating star steps, and groups of visitors
linked through shared segments.

Every node keeps edges towards smaller nodes.  A large-star step hangs all
larger neighbours of a node on the smallest node it knows; a small-star
step does the same for its smaller neighbours.  Alternating them turns each
component into one star around its smallest node in a number of rounds that
grows with the logarithm of the longest chain, not with its length.  Both
steps take a grouped minimum (combined map-side) and one join, so a hub is
one row per map task in the grouping and a splittable key in the join.
Each round is checkpointed, which cuts the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs
from audiflux.session import require_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """`edges` point from the larger node `a` to the smaller node `b`."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component = smallest node reachable) for every node that has an
    edge to another node.  Null ends and loops are ignored."""
    require_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("ok"))
        .where("ok").select("a", "b").distinct().checkpoint()
    )

    def summary(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = summary(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def connected_groups(segments: DataFrame) -> DataFrame:
    """(visitorId, group_id = smallest visitor id of its component, group_size).

    A segment links each of its visitors to its smallest one, which joins
    the same visitors as linking every pair."""
    require_checkpoint_dir(segments.sparkSession)
    members = membership_pairs(segments, visitor="v", segment="seg").distinct().checkpoint()
    first = members.groupBy("seg").agg(F.min("v").alias("first"))
    found = connected_components(members.join(first, "seg"), "v", "first")
    labels = (
        members.select("v").distinct().join(found.withColumnRenamed("node", "v"), "v", "left")
        .select("v", F.coalesce("component", "v").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("visitorId"), F.col("label").alias("group_id"), "group_size"
    )
