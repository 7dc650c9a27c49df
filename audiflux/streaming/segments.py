"""Segment file streams: checkpointed pass-through, landing of raw export
lines with a quarantine, de-duplication of re-sent snapshots and running
per-visitor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiflux.functions.records import encode_json
from audiflux.operators.membership import conform_schema
from audiflux.operators.segment_files import split_lines
from audiflux.schemas import SEGMENT, TIMED_ARRIVAL, TIMED_SEGMENT
from audiflux.session import path_exists
from audiflux.sources.json_files import json_stream_scan, read_json_lines_stream
from audiflux.streaming.common import batch_writer, query_folder, start_stream
from audiflux.streaming.latest import latest_rows_writer


def stream_segments(
    spark: SparkSession,
    input_path: str,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Deliver every segment row of newly arrived JSON Lines files to a
    sink, bound to the declared nullable schema.  The checkpoint records
    which files were read, so a restart reads only new ones; file sinks
    commit each batch once."""
    stream = conform_schema(json_stream_scan(spark, input_path, SEGMENT, max_files_per_trigger), SEGMENT)
    return start_stream(stream, sink, path, checkpoint, "append", trigger_seconds, available_now)


def _landing_writer(table_path: str, quarantine_path: str):
    good_w = batch_writer(table_path)
    bad_w = batch_writer(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good, bad = split_lines(batch)
            good_w(good, batch_id)
            bad_w(bad.select("path", "line", "reason"), batch_id)
        finally:
            batch.unpersist()

    return write


def land_segment_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land raw segment export files arriving under `input_path`: valid
    lines are appended to the table (path, id, visitorIds), failing lines
    to the quarantine (path, line, reason).  Each micro-batch replaces its
    own output folder if retried, so a restart neither loses nor repeats
    rows."""
    lines = read_json_lines_stream(spark, input_path, max_files_per_trigger)
    return start_stream(lines, _landing_writer(table_path, quarantine_path), None, checkpoint, "append",
                        trigger_seconds, available_now)


def _first_arrivals_writer(path: str):
    """Writes the earliest of each snapshot's copies, unless an earlier
    micro-batch of the query has written that snapshot."""
    write_new = batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot = F.unhex(F.md5(encode_json(F.struct("id", "visitorIds", F.unix_micros("timestamp"))).cast("binary")))
        arrival = F.struct(F.col("arrived_at").isNull(), "arrived_at")
        first = (
            batch.where(F.col("timestamp").isNotNull()).withColumn("snapshot", snapshot)
            .groupBy("snapshot").agg(F.min_by(F.struct(*TIMED_ARRIVAL.names), arrival).alias("r")).select("r.*", "snapshot")
        )
        written = query_folder(spark, path.rstrip("/"))
        if path_exists(spark, written):
            seen = spark.read.schema("snapshot BINARY, batch LONG").parquet(written).where(F.col("batch") < batch_id)
            first = first.join(seen, "snapshot", "left_anti")
        write_new(first, batch_id)

    return write


def dedupe_segment_events(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    reader_options: dict | None = None,
) -> StreamingQuery:
    """Append each distinct snapshot (id, visitor list, event time) once,
    when first seen, with the earliest arrival of its copies in that
    micro-batch.  Nothing is dropped for lateness: a 128-bit hash is written
    beside every snapshot, and each micro-batch is compared with the hashes that
    the query has written before.  `read_batches` reads the output."""
    stream = json_stream_scan(spark, input_path, TIMED_ARRIVAL, max_files_per_trigger, **(reader_options or {}))
    return start_stream(stream, _first_arrivals_writer(output_path), None, checkpoint, "append", trigger_seconds, available_now)


def running_visitor_lists(stream: DataFrame) -> DataFrame:
    """Per visitor value: the distinct non-null segment ids seen so far."""
    return (
        stream.select(F.explode("visitorIds").alias("visitorId"), "id")
        .groupBy("visitorId")
        .agg(F.array_sort(F.collect_set("id")).alias("segmentIds"))
    )


def stream_visitor_lists(
    spark: SparkSession,
    input_path: str,
    updates_path: str,
    checkpoint: str,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    reader_options: dict | None = None,
) -> StreamingQuery:
    """Keep running per-visitor segment sets, never evicted; each
    micro-batch's changed lists go to `updates_path`, where `read_latest`
    finds the current ones."""
    stream = json_stream_scan(spark, input_path, TIMED_SEGMENT, max_files_per_trigger, **(reader_options or {}))
    return start_stream(running_visitor_lists(stream), latest_rows_writer(updates_path, ["visitorId"]), None, checkpoint,
                        "update", trigger_seconds, available_now)
