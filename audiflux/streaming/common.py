"""Starting streams: triggers, checkpoints, sinks, and idempotent
per-micro-batch output for results that Spark's file sinks cannot write
(update-mode results, side tables, quarantines)."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiflux.session import path_exists


def with_trigger(writer, trigger_seconds: float | None = None, available_now: bool = False):
    """Set the micro-batch trigger: drain what is available and stop, or run
    every `trigger_seconds` seconds."""
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer


#: With several stateful operators allowed, Spark drops late rows by the
#: watermark of the batch before the last one.  A query with a single one can
#: drop them by the watermark of all data before the batch.
PROMPT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@contextmanager
def _session_options(spark: SparkSession, options: dict | None):
    """Settings for a query that starts inside; it keeps a copy of the session,
    whose own settings are then put back."""
    before = {k: spark.conf.get(k, None) for k in options or {}}
    for k, v in (options or {}).items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start_stream(
    df: DataFrame,
    sink: str | Callable = "console",
    path: str | None = None,
    checkpoint: str | None = None,
    output_mode: str = "append",
    trigger_seconds: float | None = 1,
    available_now: bool = False,
    query_name: str | None = None,
    partition_by=None,
    options: dict | None = None,
    session_options: dict | None = None,
) -> StreamingQuery:
    """Start `df` into a sink.

    `sink` is a format name ("console", "json", "csv", "parquet",
    "memory", ...) or a function (batch DataFrame, batch id) run per
    micro-batch.  With a checkpoint, a restarted query resumes where it
    stopped."""
    w = df.writeStream.outputMode(output_mode)
    if callable(sink):
        w = w.foreachBatch(sink)
    else:
        w = w.format(sink)
        if sink == "console":
            w = w.option("truncate", "false")
    if options:
        w = w.options(**options)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = with_trigger(w, trigger_seconds, available_now)
    with _session_options(df.sparkSession, session_options):
        return w.start(path) if path else w.start()


def batch_writer(path: str, fmt: str = "parquet", partition_by=None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to
    `path/query=<first write>-<query id>/batch=<id>`, replacing that folder if
    the batch is retried, so every batch lands exactly once.  The query id
    comes from the checkpoint: a query with another checkpoint adds to the
    same path without touching what is there."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = query_folder(batch.sparkSession, path.rstrip("/"))
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        w.format(fmt).save(f"{folder}/batch={int(batch_id)}")

    return write


def query_folder(spark: SparkSession, root: str) -> str:
    """The folder of the query at work: the one it has, or a new one that sorts after all others."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    if path_exists(spark, root):
        base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for found in files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/query=*-{query}")) or []:
            return f"{root}/{found.getPath().getName()}"
    return f"{root}/query={time.time_ns() // 1000:020d}-{query}"


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Rows written by `batch_writer`, with their `query` and `batch`."""
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def latest_per_key(updates: DataFrame, keys: list[str], order: tuple[str, ...] = ("query", "batch"),
                   keep_order: bool = False) -> DataFrame:
    """The last emitted row per key from an update log (null keys group
    together), with the columns of `order` if `keep_order`.  `max_by` combines
    map-side, so hot keys stay cheap."""
    cols = [c for c in updates.columns if c not in keys and (keep_order or c not in order)]
    return (
        updates.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def console_sink(stream: DataFrame, trigger_seconds: float | None = 1, checkpoint: str | None = None,
                 output_mode: str = "append") -> StreamingQuery:
    """Print a preview of each micro-batch."""
    return start_stream(stream, "console", None, checkpoint, output_mode, trigger_seconds)


__all__ = [
    "batch_writer",
    "console_sink",
    "latest_per_key",
    "query_folder",
    "read_batches",
    "start_stream",
    "with_trigger",
]
