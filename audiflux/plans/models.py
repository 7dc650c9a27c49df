"""Graph and model jobs over segment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiflux.operators import graph, models
from audiflux.plans.audience import segment_lists


def connected_visitor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors grouped into components linked by shared segments."""
    return graph.connected_groups(segment_lists(spark, tables_dir))


def visitor_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """k-means clusters of visitors by segment membership."""
    return models.visitor_clusters(segment_lists(spark, tables_dir), k)


def lookalike_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                     target: str = "sg_newsletter_optin") -> DataFrame:
    """Membership scores for the target segment; the model is saved to `model_path`."""
    return models.lookalike_scores(segment_lists(spark, tables_dir), target, model_path)


def segment_embeddings(spark: SparkSession, tables_dir: str, rank: int = 16) -> DataFrame:
    """Vectors for segments and visitors from the membership matrix."""
    return models.segment_embeddings(segment_lists(spark, tables_dir), rank)
