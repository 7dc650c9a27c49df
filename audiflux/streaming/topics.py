"""Message topic streams: key-partitioned archive, running counts, hourly
rates, record parsing with a quarantine, caller-supplied handlers and a
received-message metric.

The archive brings the messages of a key together before it appends them as
JSON Lines under key=<escaped key>/ folders, since otherwise every task writes
a small file for every key; the file sink's commit log makes the output
exactly-once for readers of the archive root."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from audiflux.functions.text import decode_utf8, utf8_length
from audiflux.operators.membership import decode_messages
from audiflux.operators.messages import parse_object, parse_records, with_parsed
from audiflux.sinks.tables import replace_table
from audiflux.sources.messages import message_stream_scan
from audiflux.streaming.common import batch_writer, start_stream
from audiflux.streaming.latest import latest_rows_writer

ARCHIVE_SCHEMA = "value STRING, key STRING"

#: Groups of keys that a micro-batch is dealt to before it is archived.  Spark joins
#: small groups and splits large ones, where each key then gets a file for every
#: part; with many groups, only those of very busy keys are large.
KEY_GROUPS = 2000

#: Hadoop writes a checksum file beside every file on a local file system, and starts a
#: process for each of the two to set its permissions, which takes longer than writing
#: the few messages of most keys.  The archive goes without checksum files.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

#: What identifies a row of the running counts, for `read_latest`.
COUNT_KEYS = ["key"]
WINDOW_KEYS = ["key", "window_start"]


def archive_messages(
    spark: SparkSession,
    servers: str | None,
    topics,
    output_path: str,
    checkpoint: str,
    starting_offsets: str = "latest",
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    fmt: str = "kafka",
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    by_key_files: bool = True,
    observe_received: bool = False,
) -> StreamingQuery:
    """Land a topic as JSON Lines under one folder per message key.

    Values are archived as strings, never parsed.  `by_key_files`
    shuffles each micro-batch by key, so that a key gets one file per trigger
    (a very busy one several) instead of one per task.  `observe_received` attaches a `received`
    count to every micro-batch's progress (see `ReceivedCounter`)."""
    raw = message_stream_scan(spark, servers, topics, starting_offsets, fmt, source_path, max_files_per_trigger)
    if observe_received:
        raw = raw.observe("received", F.count(F.lit(1)).alias("received"))
    out = decode_messages(raw)
    if by_key_files:
        out = out.hint("rebalance", KEY_GROUPS, "key")
    return start_stream(out, "json", output_path, checkpoint, "append", trigger_seconds, available_now,
                        partition_by="key", session_options=PLAIN_LOCAL_FILES)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back with its declared schema (null and empty keys
    both read back as null)."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(path).select("key", "value")


def compact_archive(spark: SparkSession, archive_path: str, output_root: str, files_per_key: int = 1) -> str:
    """Rewrite the archive as at most `files_per_key` files per key folder,
    rows unchanged, into a new version under `output_root`; readers switch
    to it only once it is complete.  Returns the version path.

    Rows of a key are spread over `files_per_key` hash buckets, so a hot key
    can be given more files (and writer tasks) than the rest."""
    rows = read_archive(spark, archive_path)
    n = max(1, int(files_per_key))
    bucket = F.pmod(F.xxhash64("value"), F.lit(n)) if n > 1 else F.lit(0)
    spread = rows.withColumn("_b", bucket).repartition("key", "_b").drop("_b")
    return replace_table(spread.select("value", "key"), output_root, partition_by="key", fmt="json")


def count_by_key(
    spark: SparkSession,
    servers: str | None,
    topics,
    updates_path: str,
    checkpoint: str,
    starting_offsets: str = "latest",
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    fmt: str = "kafka",
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running message count per decoded key, kept for the life of the
    query; each micro-batch's updated counts go to `updates_path`,
    where `read_latest` finds the current ones."""
    raw = message_stream_scan(spark, servers, topics, starting_offsets, fmt, source_path, max_files_per_trigger)
    counts = raw.groupBy(decode_utf8("key").alias("key")).count()
    return start_stream(counts, latest_rows_writer(updates_path, COUNT_KEYS), None, checkpoint, "update", trigger_seconds, available_now)


def messages_per_key_window(
    spark: SparkSession,
    servers: str | None,
    topics,
    updates_path: str,
    checkpoint: str,
    size: str = "1 hour",
    delay: str | None = None,
    starting_offsets: str = "latest",
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    fmt: str = "kafka",
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Messages and value bytes per key and window of message time, emitted
    as updated counts per micro-batch.  With `delay` None no row is dropped
    as late and window state is never evicted; give a delay to bound it."""
    raw = message_stream_scan(spark, servers, topics, starting_offsets, fmt, source_path, max_files_per_trigger)
    if delay:
        raw = raw.withWatermark("timestamp", delay)
    agg = raw.groupBy(decode_utf8("key").alias("key"), F.window("timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(utf8_length("value")), F.lit(0)).cast("long").alias("bytes"),
    )
    out = agg.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "messages", "bytes")
    return start_stream(out, latest_rows_writer(updates_path, WINDOW_KEYS), None, checkpoint, "update", trigger_seconds,
                        available_now)


def _records_writer(table_path: str, quarantine_path: str):
    good_w = batch_writer(table_path)
    bad_w = batch_writer(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good_w(parse_records(batch), batch_id)
            is_object = with_parsed(parse_object(decode_utf8("value")), lambda v: v.isNotNull())
            bad = batch.where(~is_object).select(
                "topic", "partition", "offset",
                F.when(F.col("value").isNull(), "null_value").otherwise("not_json").alias("reason"),
            )
            bad_w(bad, batch_id)
        finally:
            batch.unpersist()

    return write


def stream_message_records(
    spark: SparkSession,
    servers: str | None,
    topics,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    starting_offsets: str = "latest",
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    fmt: str = "kafka",
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse the message stream into records appended to a table; null and
    non-object values go to the quarantine with their position and reason.
    Each micro-batch replaces its own folders if retried."""
    raw = message_stream_scan(spark, servers, topics, starting_offsets, fmt, source_path, max_files_per_trigger)
    return start_stream(raw, _records_writer(table_path, quarantine_path), None, checkpoint, "append",
                        trigger_seconds, available_now)


def stream_handler(
    spark: SparkSession,
    servers: str | None,
    topics,
    handler: Callable[[DataFrame], DataFrame],
    sink: str | Callable = "console",
    path: str | None = None,
    checkpoint: str | None = None,
    output_mode: str = "append",
    starting_offsets: str = "latest",
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    fmt: str = "kafka",
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Run `handler` (DataFrame -> DataFrame) over the decoded message
    stream (key, value) and deliver its result to a sink."""
    raw = message_stream_scan(spark, servers, topics, starting_offsets, fmt, source_path, max_files_per_trigger)
    return start_stream(decode_messages(raw).transform(handler), sink, path, checkpoint, output_mode,
                        trigger_seconds, available_now)


class ReceivedCounter(StreamingQueryListener):
    """Collects the `received` metric observed by `archive_messages` per
    micro-batch (keyed by query and batch id, so a replayed progress event
    is not counted twice)."""

    def __init__(self, name: str = "received"):
        self.name = name
        self.per_batch: dict[tuple[str, int], int] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        m = p.observedMetrics.get(self.name)
        if m is not None:
            self.per_batch[(str(p.id), int(p.batchId))] = int(m["received"])

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def seen(self, query_id: str, batch_id: int) -> bool:
        return (str(query_id), int(batch_id)) in self.per_batch

    def total(self, query_id: str | None = None) -> int:
        return sum(v for (q, _), v in self.per_batch.items() if query_id is None or q == query_id)


def archive_layout(spark: SparkSession, archive_path: str) -> DataFrame:
    """Per key folder of the archive: data files, their bytes and the rows
    they hold, to choose `files_per_key` before compacting.  File sizes
    come from the scan's file metadata; each file is counted once."""
    rows = spark.read.schema(ARCHIVE_SCHEMA).json(archive_path).select(
        "key", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    per_file = rows.groupBy("key", "file").agg(F.count(F.lit(1)).alias("rows"), F.first("size").alias("size"))
    return per_file.groupBy("key").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum("rows").cast("long").alias("rows"),
    )
