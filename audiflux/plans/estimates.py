"""Estimation and sampling jobs over segment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiflux.operators import sketches
from audiflux.plans.audience import segment_lists


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors over all segment lists."""
    return sketches.approx_distinct_visitors(segment_lists(spark, tables_dir))


def approx_segment_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per segment."""
    return sketches.approx_segment_reach(segment_lists(spark, tables_dir))


def heavy_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors holding at least 0.1% of memberships, estimated."""
    return sketches.heavy_visitors(segment_lists(spark, tables_dir))


def segment_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of segment sizes."""
    return sketches.segment_size_quantiles(segment_lists(spark, tables_dir))


def sample_visitor_lists(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A 1% visitor sample with complete segment sets."""
    return sketches.sample_visitors(segment_lists(spark, tables_dir), fraction, seed)
