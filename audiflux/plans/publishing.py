"""Publishing jobs: draft records and visitor lists as keyed JSON messages.

The builders return (key, value) frames and work on tables and streams
alike; `sinks.messages` sends them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.functions.records import bucket_key, build_record, encode_json, label_sequence
from audiflux.operators.aggregate import invert_distinct
from audiflux.sources.tables import read_table


def records_to_messages(
    drafts: DataFrame, buckets: int = 3, prefix: str = "account_", pattern: str = "Footer_%d"
) -> DataFrame:
    """One message per draft: key routes by account, value is the compact
    JSON record {id, body: {header, footers}} with nulls written out."""
    record = build_record(F.col("record_id"), F.col("header"), label_sequence(F.col("footer_count"), pattern))
    return drafts.select(
        bucket_key(F.col("account_no"), buckets, prefix).alias("key"),
        encode_json(record).alias("value"),
    )


def visitor_lists_to_messages(segments: DataFrame) -> DataFrame:
    """One message per non-null visitor with a non-null segment id: keyed by
    the visitor, value {"id": visitor, "segmentIds": [...]}."""
    inv = invert_distinct(segments).where(F.col("visitorId").isNotNull() & (F.size("segmentIds") > 0))
    return inv.select(
        F.col("visitorId").alias("key"),
        encode_json(F.struct(F.col("visitorId").alias("id"), F.col("segmentIds"))).alias("value"),
    )


def publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages for every draft in `record_drafts`."""
    return records_to_messages(
        read_table(spark, tables_dir, "record_drafts", ["record_id", "account_no", "header", "footer_count"])
    )


def publish_visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages for every visitor in `segment_lists`."""
    return visitor_lists_to_messages(read_table(spark, tables_dir, "segment_lists", ["id", "visitorIds"]))
