"""Sizes, counts and data-quality summaries of segment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Per segment id (null id one group): rows, list entries and distinct
    non-null visitors, in one pass over the exploded lists."""
    x = segments.select("id", F.posexplode_outer("visitorIds").alias("pos", "v"))
    return x.groupBy("id").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("rows"),
        F.count("pos").alias("entries"),
        F.countDistinct("v").alias("visitors"),
    )


def segment_visitor_counts(segments: DataFrame, keep_null_id: bool = False) -> DataFrame:
    """Per segment id: distinct non-null visitors over all its rows; ids
    with no visitors get 0."""
    src = segments if keep_null_id else segments.where(F.col("id").isNotNull())
    x = src.select("id", F.explode_outer("visitorIds").alias("v"))
    return x.groupBy("id").agg(F.countDistinct("v").alias("visitors"))


def visitor_segment_counts(segments: DataFrame) -> DataFrame:
    """Per non-null visitor: memberships (repeats counted) and distinct
    segments, over pairs with both sides non-null."""
    return (
        membership_pairs(segments)
        .groupBy("visitorId")
        .agg(F.count(F.lit(1)).alias("memberships"), F.countDistinct("id").alias("segments"))
    )


def top_visitors_by_segments(segments: DataFrame, n: int = 100) -> DataFrame:
    """The `n` visitors in the most distinct segments, ties by id."""
    counts = membership_pairs(segments).groupBy("visitorId").agg(
        F.countDistinct("id").alias("segments")
    )
    top = counts.orderBy(F.desc("segments"), F.asc("visitorId")).limit(n)
    w = Window.orderBy(F.desc("segments"), F.asc("visitorId"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "visitorId", "segments"
    )


def size_histogram(segments: DataFrame) -> DataFrame:
    """Segment counts per power-of-two bucket of distinct visitors; size 0
    has its own bucket [0, 1)."""
    sizes = segment_visitor_counts(segments, keep_null_id=True)
    low = F.when(
        F.col("visitors") == 0, F.lit(0).cast("long")
    ).otherwise(F.pow(F.lit(2), F.length(F.bin("visitors")) - 1).cast("long"))
    high = F.when(F.col("visitors") == 0, F.lit(1).cast("long")).otherwise(low * 2)
    return (
        sizes.select(low.alias("bucket_low"), high.alias("bucket_high"))
        .groupBy("bucket_low", "bucket_high")
        .agg(F.count(F.lit(1)).alias("segments"))
    )


def quality_report(segments: DataFrame) -> DataFrame:
    """One row of data-quality counts over segment exports.

    Rows are first combined with their exact repeats (one shuffle on the
    whole row), per-row tests are weighted by multiplicity, then folded per
    id and finally into one row."""
    ids = F.col("visitorIds")
    nonnull = F.filter(ids, lambda x: x.isNotNull())
    distinct_rows = segments.groupBy("id", "visitorIds").agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    def weighted_n(expr):
        return F.sum(F.when(ids.isNotNull(), expr).otherwise(0) * c)

    per_id = distinct_rows.groupBy("id").agg(
        F.sum(c).alias("rows"),
        weighted(F.col("id") == "").alias("empty_id"),
        weighted(F.col("id") != F.regexp_replace(F.col("id"), r"^\s+|\s+$", "")).alias("padded_id"),
        weighted(ids.isNull()).alias("null_list"),
        weighted(F.size(ids) == 0).alias("empty_list"),
        weighted_n(F.size(F.filter(ids, lambda x: x.isNull()))).alias("null_elements"),
        weighted_n(F.size(F.filter(ids, lambda x: x == ""))).alias("empty_elements"),
        F.sum(c - 1).alias("repeated_rows"),
        weighted_n(F.size(nonnull) - F.size(F.array_distinct(nonnull))).alias("repeated_in_list"),
    )
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_id"),
        *[
            F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k)
            for k in ("empty_id", "padded_id", "null_list", "empty_list", "null_elements", "empty_elements", "repeated_rows")
        ],
        F.count(F.when(F.col("id").isNotNull() & (F.col("rows") > 1), 1)).cast("long").alias("repeated_ids"),
        F.coalesce(F.sum("repeated_in_list"), F.lit(0)).cast("long").alias("repeated_in_list"),
    )
