"""Compare and refresh visitor lists against a new segment export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs


def partial_pairs(partials: DataFrame) -> DataFrame:
    """(visitorId, id) memberships named by visitor lists, both non-null."""
    return (
        partials.where(F.col("id").isNotNull())
        .select(F.col("id").alias("visitorId"), F.explode("segmentIds").alias("id"))
        .where(F.col("id").isNotNull())
    )


def list_changes(current: DataFrame, segments: DataFrame) -> DataFrame:
    """Per visitor whose segment set differs between the current visitor
    lists and a fresh inversion of `segments`: the ids added and removed.

    Both sides are tagged and unioned, so one shuffle on (visitor, segment)
    finds each membership's sides and a second, map-side combined, collects
    per visitor; no join on the skewed visitor key."""
    cur = partial_pairs(current).select("visitorId", "id", F.lit(1).alias("cur"), F.lit(0).alias("new"))
    new = membership_pairs(segments).select("visitorId", "id", F.lit(0).alias("cur"), F.lit(1).alias("new"))
    both = cur.unionByName(new).groupBy("visitorId", "id").agg(
        F.max("cur").alias("cur"), F.max("new").alias("new")
    )
    changed = both.where(F.col("cur") != F.col("new"))
    return (
        changed.groupBy("visitorId")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("new") == 1, F.col("id")))).alias("added"),
            F.array_sort(F.collect_list(F.when(F.col("cur") == 1, F.col("id")))).alias("removed"),
        )
    )


def refresh_lists(current: DataFrame, segments: DataFrame) -> DataFrame:
    """Upsert an export into visitor lists: every exported segment's
    memberships replace its old ones, other segments keep theirs.

    Exported segments include ids whose lists are null or empty.  The
    anti-join on segment id lets adaptive execution broadcast the exported
    id set when it is small and shuffle it otherwise."""
    exported = segments.where(F.col("id").isNotNull()).select("id").distinct()
    kept_old = partial_pairs(current).join(exported, "id", "left_anti")
    new = membership_pairs(segments)
    return (
        kept_old.unionByName(new)
        .groupBy("visitorId")
        .agg(F.array_sort(F.collect_set("id")).alias("segmentIds"))
    )
