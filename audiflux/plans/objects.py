"""Object-store jobs: each writes named objects under a base location,
quarantines rejected rows (as a new version of the quarantine table at
`quarantine_path`), and returns the stored objects listed back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.operators import objects as ops
from audiflux.schemas import SEGMENT
from audiflux.session import path_exists, work_folder
from audiflux.sinks.objects import list_objects, manifest_path, object_sink
from audiflux.sinks.tables import replace_table, written
from audiflux.sources.tables import read_table


def store_objects(spark: SparkSession, tables_dir: str, base_uri: str, quarantine_path: str) -> DataFrame:
    """Store `object_puts` bodies under safe, unambiguous names."""
    stored, rejected = ops.resolve_objects(read_table(spark, tables_dir, "object_puts", ["object_key", "body"]))
    replace_table(rejected, quarantine_path)
    object_sink(stored, base_uri)
    return list_objects(spark, base_uri)


def store_segment_objects(spark: SparkSession, tables_dir: str, base_uri: str) -> DataFrame:
    """Store one JSON object of distinct visitors per segment."""
    parts = ops.segment_object_parts(read_table(spark, tables_dir, "segment_lists", ["id", "visitorIds"]))
    object_sink(parts, base_uri, part_col="part")
    return list_objects(spark, base_uri).select("object_key", "body")


def sync_segment_objects(spark: SparkSession, segments: DataFrame, base_uri: str) -> DataFrame:
    """(object_key, status, visitorIds): the objects under `base_uri` after
    writing those segments of an export that are new or changed.

    What to write is decided and kept before the first write.  A run that fails
    leaves objects that the next one finds missing, unreadable or complete."""
    before = ops.object_changes(stored_objects(spark, base_uri), segments)
    changes = written(before, work_folder(spark, "object-changes"))
    due = changes.where(F.col("status").isin("new", "changed")).select("object_key")
    named = segments.where(F.col("id").isNotNull()).withColumn("object_key", ops.segment_object_name())
    object_sink(ops.segment_object_parts(named.join(due, "object_key", "left_semi")), base_uri, part_col="part")
    lists = list_objects(spark, base_uri).select("object_key", F.from_json("body", SEGMENT)["visitorIds"].alias("visitorIds"))
    return changes.join(lists, "object_key").select("object_key", "status", "visitorIds")


def stored_objects(spark: SparkSession, base_uri: str) -> DataFrame:
    """The objects under `base_uri`; none if nothing was stored there yet."""
    if path_exists(spark, manifest_path(base_uri)):
        return list_objects(spark, base_uri)
    return spark.createDataFrame([], "object_key STRING, size BIGINT, body STRING")


def store_message_objects(spark: SparkSession, tables_dir: str, base_uri: str, quarantine_path: str) -> DataFrame:
    """Store each parseable message record as key/id.json."""
    stored, rejected = ops.message_objects(read_table(spark, tables_dir, "topic_messages"))
    replace_table(rejected, quarantine_path)
    object_sink(stored, base_uri)
    return list_objects(spark, base_uri).select("object_key", "body")
