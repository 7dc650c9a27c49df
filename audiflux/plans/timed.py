"""Batch jobs over timed segment snapshots (`segment_events`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiflux.operators import timed
from audiflux.sources.tables import read_table


def segment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_events", ["id", "visitorIds", "timestamp"])


def daily_segment_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots and distinct visitors per segment and UTC day."""
    return timed.daily_reach(segment_events(spark, tables_dir))


def backfill_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-visitor daily segment sets restated over all snapshots."""
    return timed.backfill_daily(segment_events(spark, tables_dir))


def write_daily_visitors(df: DataFrame, path: str) -> None:
    """Write per-visitor daily sets partitioned by day, replacing only the
    days present in `df`."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def visitor_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time, active days and segments per visitor."""
    return timed.first_last_seen(segment_events(spark, tables_dir))


def segment_daily_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors present, entered and left per segment and day."""
    return timed.daily_churn(segment_events(spark, tables_dir))


def visitor_activity_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions split by gaps of `gap_minutes` or more."""
    return timed.activity_sessions(segment_events(spark, tables_dir), gap_minutes)


def sliding_segment_reach(spark: SparkSession, tables_dir: str, length_hours: int = 24, slide_hours: int = 1) -> DataFrame:
    """Distinct visitors per segment over sliding windows, by default of 24
    hours and one for each hour."""
    return timed.sliding_reach(segment_events(spark, tables_dir), length_hours, slide_hours)


def visitor_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day each visitor was seen in each segment."""
    return timed.visitor_segment_history(segment_events(spark, tables_dir))


def build_membership_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was in which segment, from when until when, over all snapshots."""
    return timed.membership_periods(segment_events(spark, tables_dir))


def segment_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which segments visitors enter next, how many do and how soon."""
    return timed.segment_journeys(segment_events(spark, tables_dir))
