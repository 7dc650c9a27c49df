"""Bounded-memory estimates over memberships.

Distinct counts use Apache DataSketches HLL sketches (`hll_sketch_agg`),
which merge map-side and across runs (`hll_union_agg`); below a few
thousand distinct values a sketch keeps exact coupons, so small counts
come out exact.  They skip empty strings, so values enter with a mark in
front.  Heavy hitters come from a frequent-items sketch (`approx_top_k`)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs

DISTINCT_LG_K = 14
PER_SEGMENT_LG_K = 12


def _marked(value: str) -> Column:
    return F.concat(F.lit("="), F.col(value))


def visitor_sketch(segments: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row holding an HLL sketch of the distinct non-null visitors."""
    v = segments.select(F.explode("visitorIds").alias("v"))
    return v.agg(F.hll_sketch_agg(_marked("v"), lg_k).alias("sketch"))


def estimate(sketches: DataFrame, name: str = "visitors") -> DataFrame:
    return sketches.select(F.hll_sketch_estimate("sketch").cast("double").alias(name))


def approx_distinct_visitors(segments: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct non-null visitors, in one pass."""
    return estimate(visitor_sketch(segments, lg_k))


def approx_segment_reach(segments: DataFrame, lg_k: int = PER_SEGMENT_LG_K) -> DataFrame:
    """Estimated distinct visitors per non-null segment id (0 when none)."""
    x = segments.where(F.col("id").isNotNull()).select("id", F.explode_outer("visitorIds").alias("v"))
    return x.groupBy("id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_marked("v"), lg_k)), F.lit(0)).cast("double").alias("visitors")
    )


def heavy_visitors(segments: DataFrame, threshold: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Visitors holding at least `threshold` of all memberships (list
    elements under non-null ids), with counts estimated within `error` of
    the total.

    A sketch of m counters errs by at most 3.5 / m of the total.  No more than
    1 / (threshold - error) visitors can be above the reporting line, and as
    many are asked for."""
    counters = 1 << math.ceil(math.log2(3.5 / error))
    most = math.ceil(1 / (threshold - error)) + 1
    elements = segments.where(F.col("id").isNotNull()).select(F.explode("visitorIds").alias("v"))
    found = elements.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(v, {most}, {counters}) FILTER (WHERE v IS NOT NULL)").alias("top"),
    ).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= F.lit(threshold - error / 2) * F.col("n")).select(
        F.col("t.item").alias("visitorId"), F.col("t.count").cast("double").alias("memberships"))


def segment_size_quantiles(segments: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of segment sizes (distinct non-null visitors per
    non-null id); each returned size is a real size whose rank is within
    1/accuracy of the quantile."""
    sizes = (
        segments.where(F.col("id").isNotNull())
        .select("id", F.explode_outer("visitorIds").alias("v"))
        .groupBy("id")
        .agg(F.countDistinct("v").alias("size"))
    )
    qs = [float(q) for q in quantiles]
    got = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("s"))
    return got.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("s").alias("size"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.size").cast("long").alias("size"))


def sample_visitors(segments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform Bernoulli sample of visitors (non-null, with a non-null
    segment id) with their exact distinct segment sets.  Whether a visitor
    is chosen depends only on a hash of its id and the seed, so the filter
    runs before the shuffle and reruns draw the same sample."""
    u = F.pmod(F.xxhash64(F.col("visitorId"), F.lit(int(seed))), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        membership_pairs(segments)
        .where(u < F.lit(float(fraction)))
        .groupBy("visitorId")
        .agg(F.array_sort(F.collect_set("id")).alias("segmentIds"))
    )
