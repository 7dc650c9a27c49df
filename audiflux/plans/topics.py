"""Batch jobs over the landed message topic (`topic_messages`)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.operators import messages
from audiflux.operators.membership import decode_messages as _decode
from audiflux.operators.payload_fields import payload_fields
from audiflux.session import work_folder
from audiflux.sinks.messages import message_publish
from audiflux.sinks.tables import read_current, replace_table, written
from audiflux.sources.tables import read_table


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value decoded as UTF-8 text, broker metadata dropped."""
    return _decode(read_table(spark, tables_dir, "topic_messages", ["key", "value"]))


def parse_message_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Values that are JSON objects, parsed as records with their position.
    All other rows go to the new folder `quarantine`."""
    raw = topic_messages(spark, tables_dir)
    written(messages.without_object(raw), quarantine or work_folder(spark, "messages-without-record"))
    return messages.parse_records(raw)


def validate_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Positions of topic rows unfit for archiving or parsing, with the first
    reason.  The whole rows go to the new folder `quarantine`."""
    failing = messages.failing(topic_messages(spark, tables_dir))
    return written(failing, quarantine or work_folder(spark, "failing-messages")).select(*messages.POSITION, "reason")


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic position."""
    return messages.dedupe(topic_messages(spark, tables_dir))


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, count, gaps and repeats per topic partition."""
    return messages.offset_ranges(
        read_table(spark, tables_dir, "topic_messages", ["topic", "partition", "offset", "timestamp"])
    )


def message_size_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message count, bytes, largest value and tombstones per key."""
    return messages.size_by_key(read_table(spark, tables_dir, "topic_messages", ["key", "value"]))


def top_message_keys(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The busiest keys and their share of all messages."""
    return messages.top_keys(read_table(spark, tables_dir, "topic_messages", ["key"]), n)


def message_rate_anomalies(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Hours far above a key's usual hourly message rate."""
    return messages.rate_anomalies(read_table(spark, tables_dir, "topic_messages", ["key", "timestamp"]), factor)


def duplicate_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids carried by more than one topic position."""
    return messages.duplicate_record_ids(messages.parse_records(topic_messages(spark, tables_dir)))


def upsert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every record id."""
    return messages.latest_records(messages.parse_records(topic_messages(spark, tables_dir)))


def merge_records_into(spark: SparkSession, table_root: str, records: DataFrame) -> str:
    """Merge parsed records into the keyed table at `table_root`: new ids
    are inserted and older versions replaced, never newer ones.  The table
    is replaced as a whole; returns the new version's path."""
    batch = records.select(*messages.RECORD_COLUMNS)
    current = read_current(spark, table_root)
    merged = messages.latest_records(batch if current is None else current.unionByName(batch))
    return replace_table(merged, table_root)


def compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-tombstone value per topic and key."""
    return messages.compact(topic_messages(spark, tables_dir))


def redrive_retry_messages(spark: SparkSession, tables_dir: str, servers: str | None = None,
                           main: str = "audience.records", retry: str = "audience.records.retry",
                           fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Messages of the retry topic that never reached the main topic, after
    publishing each there once.

    They are written down first, so that a retried run of the publishing sends
    what was found; delivery is at least once.  With the default format the
    folder `path`, by default a new one, stands in for the topic."""
    found = written(messages.stranded(read_table(spark, tables_dir, "topic_messages", ["topic", "key", "value"]), main, retry),
                    work_folder(spark, "stranded-messages"))
    if fmt == "parquet":
        path = path or work_folder(spark, "redriven-messages")
    message_publish(found, servers, main, fmt, path)
    return found


def discover_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and types that message values and raw export lines really hold."""
    texts = {"topic_messages": "value", "segment_lines": "line"}
    return payload_fields(reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, source, [column]).select(F.lit(source).alias("source"), F.col(column).cast("binary").alias("value"))
        for source, column in texts.items()]))
