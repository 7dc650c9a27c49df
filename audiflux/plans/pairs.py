"""Segment-pair jobs over segment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiflux.operators import pairs
from audiflux.plans.audience import segment_lists


def segment_overlap(spark: SparkSession, tables_dir: str, min_shared: int = 5,
                    block: int = pairs.BLOCK) -> DataFrame:
    """Segment pairs sharing at least `min_shared` visitors."""
    return pairs.segment_overlap(segment_lists(spark, tables_dir), min_shared, block)


def segment_cooccurrence_top5(spark: SparkSession, tables_dir: str,
                              block: int = pairs.BLOCK) -> DataFrame:
    """Each segment's five most overlapping other segments."""
    return pairs.segment_cooccurrence_top(segment_lists(spark, tables_dir), 5, block)


def segment_containment(spark: SparkSession, tables_dir: str,
                        block: int = pairs.BLOCK) -> DataFrame:
    """Segments whose visitors all sit inside another segment."""
    return pairs.segment_containment(segment_lists(spark, tables_dir), block)


def similar_segments_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment pairs with similar audiences, found by MinHash LSH."""
    from audiflux.operators.similarity import similar_segments

    return similar_segments(segment_lists(spark, tables_dir))


def similar_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor pairs with nearly the same segments, found by MinHash LSH."""
    from audiflux.operators.similarity import similar_visitors

    return similar_visitors(segment_lists(spark, tables_dir))
