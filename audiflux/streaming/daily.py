"""Daily inversion of timed segment snapshots on a stream.

Plan: file stream with the declared schema -> explode lists into
(visitor, segment, time) pairs -> event-time watermark -> per
(visitor, UTC day) collect -> sink.  The watermark follows the explode, so
a snapshot with no visitors never advances it.  A pair is dropped when its
day window has already closed (window end <= watermark in force for the
batch); in append mode each day is emitted once, after it closes.

State holds one list per open (visitor, day).  Spark's RocksDB state store
provider (spark.sql.streaming.stateStore.providerClass) keeps that state
off-heap at scale.

The queries start with `PROMPT_WATERMARK`, so that a row whose day closed
during the batch just before is dropped too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiflux.functions.text import join_ids
from audiflux.functions.time import utc_day
from audiflux.schemas import TIMED_SEGMENT
from audiflux.session import path_exists
from audiflux.sinks.csv import WRITE_OPTIONS
from audiflux.sources.json_files import json_stream_scan
from audiflux.streaming.common import PROMPT_WATERMARK, batch_writer, start_stream
from audiflux.streaming.latest import latest_rows_writer

WINDOW = "1 day"
DELAY = "10 seconds"
DAY_KEYS = ["visitorId", "window_start"]

#: Spark gives up hashing lists by group after 128 groups, and then sorts in every
#: step of the aggregation.  A task has far more visitors, so it sorts from the start.
SORTED_GROUPS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def watermark_late_data(stream: DataFrame, time_col: str = "timestamp", delay: str = DELAY) -> DataFrame:
    """Track event time on `time_col`, allowing `delay` of lateness."""
    return stream.withWatermark(time_col, delay)


def explode_timed(stream: DataFrame) -> DataFrame:
    """(visitorId, id, timestamp) per list element."""
    return stream.select(F.explode("visitorIds").alias("visitorId"), "id", "timestamp")


def tumbling_window_collect(pairs: DataFrame, size: str = WINDOW, time_col: str = "timestamp",
                            keep_window: bool = True) -> DataFrame:
    """Per (visitor, tumbling window): the sorted non-null segment ids,
    duplicates kept.  `keep_window=False` drops the window bounds."""
    agg = pairs.groupBy("visitorId", F.window(time_col, size).alias("w")).agg(
        F.collect_list("id").alias("ids")
    )
    cols = ["visitorId"]
    if keep_window:
        cols += [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    return agg.select(*cols, F.sort_array("ids").alias("segmentIds"))


def daily_inversion(stream: DataFrame, size: str = WINDOW, delay: str = DELAY, keep_window: bool = True) -> DataFrame:
    """Streaming inversion per visitor and event-time window."""
    return tumbling_window_collect(watermark_late_data(explode_timed(stream), "timestamp", delay), size,
                                   keep_window=keep_window)


def timed_source(spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None,
                 schema=TIMED_SEGMENT, **options) -> DataFrame:
    return json_stream_scan(spark, input_path, schema, max_files_per_trigger, **options)


def invert_segments_daily(
    spark: SparkSession,
    input_path: str,
    sink: str = "console",
    path: str | None = None,
    checkpoint: str | None = None,
    size: str = WINDOW,
    delay: str = DELAY,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    keep_window: bool = True,
    reader_options: dict | None = None,
) -> StreamingQuery:
    """Start the daily inversion over JSON files arriving in `input_path`;
    closed days are appended to the sink."""
    stream = timed_source(spark, input_path, max_files_per_trigger, **(reader_options or {}))
    out = daily_inversion(stream, size, delay, keep_window)
    return start_stream(out, sink, path, checkpoint, "append", trigger_seconds, available_now,
                        session_options=PROMPT_WATERMARK)


def daily_visitor_updates(
    spark: SparkSession,
    input_path: str,
    updates_path: str,
    checkpoint: str,
    size: str = WINDOW,
    delay: str = DELAY,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    reader_options: dict | None = None,
) -> StreamingQuery:
    """Daily inversion in update mode: after every micro-batch, each changed
    (visitor, day) is written again with its whole current list, under
    `updates_path`.  These files are kept; `read_latest` finds the current lists."""
    stream = timed_source(spark, input_path, max_files_per_trigger, **(reader_options or {}))
    out = daily_inversion(stream, size, delay)
    sink = latest_rows_writer(updates_path, DAY_KEYS, keep_batches=True)
    return start_stream(out, sink, None, checkpoint, "update", trigger_seconds, available_now,
                        session_options=PROMPT_WATERMARK | SORTED_GROUPS)


def daily_visitors_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    by_visitor: bool = False,
    size: str = WINDOW,
    delay: str = DELAY,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    reader_options: dict | None = None,
) -> StreamingQuery:
    """Closed visitor-days appended as headerless CSV
    (visitorId, window_day, ';'-joined ids); one folder per visitor only
    when `by_visitor`."""
    stream = timed_source(spark, input_path, max_files_per_trigger, **(reader_options or {}))
    days = daily_inversion(stream, size, delay).select(
        "visitorId",
        utc_day("window_start").cast("string").alias("window_day"),
        join_ids("segmentIds").alias("segmentIds"),
    )
    return start_stream(days, "csv", output_path, checkpoint, "append", trigger_seconds, available_now,
                        partition_by="visitorId" if by_visitor else None, options=WRITE_OPTIONS,
                        session_options=PROMPT_WATERMARK)


def _late_rows_writer(late_path: str, size_us: int, delay_us: int, arrival_col: str | None):
    """foreachBatch function reporting the rows a daily window query drops
    as late.  Each batch leaves the largest pair event time so far, for the
    next one to read.  The watermark in force for a row is the largest pair time that
    arrived before it, minus the delay: before its micro-batch, or, with an
    arrival column, before its arrival time (files of several arrival times
    can share a micro-batch)."""
    root = late_path.rstrip("/")
    write_rows = batch_writer(f"{root}/rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_late(batch, batch_id)
        finally:
            batch.unpersist()

    def _write_late(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = batch.where(F.col("timestamp").isNotNull() & (F.size("visitorIds") > 0))
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
        maxima, prior = f"{root}/_maxima/{query}", None
        if path_exists(spark, f"{maxima}/{batch_id - 1}"):
            prior = spark.read.schema("max_us BIGINT").parquet(f"{maxima}/{batch_id - 1}").first().max_us
        us = F.unix_micros("timestamp")
        prior_col = F.lit(prior).cast("long")
        if arrival_col:
            per_arrival = pairs.groupBy(arrival_col).agg(F.max(us).alias("m"))
            earlier = Window.orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
            per_arrival = per_arrival.select(
                arrival_col, F.greatest(F.max("m").over(earlier), prior_col).alias("before"))
            rows = pairs.join(per_arrival, arrival_col)
        else:
            rows = pairs.withColumn("before", prior_col)
        wm = F.col("before") - F.lit(delay_us)
        late = rows.where(F.col("before").isNotNull() & (us - F.pmod(us, F.lit(size_us)) + F.lit(size_us) <= wm)).select(
            "id", "timestamp", *([arrival_col] if arrival_col else []),
            F.timestamp_micros(wm).alias("watermark"),
            F.size("visitorIds").alias("elements"),
        )
        write_rows(late, batch_id)
        pairs.agg(F.greatest(F.max(us), prior_col).alias("max_us")).write.mode("overwrite").parquet(f"{maxima}/{batch_id}")

    return write


def _parse_duration(text: str) -> int:
    n, unit = text.split()
    unit = unit.rstrip("s").lower()
    scale = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000}[unit]
    return int(float(n) * scale)


def late_segment_events(
    spark: SparkSession,
    input_path: str,
    late_path: str,
    checkpoint: str,
    size: str = WINDOW,
    delay: str = DELAY,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    schema=TIMED_SEGMENT,
    reader_options: dict | None = None,
) -> StreamingQuery:
    """Companion of `invert_segments_daily`, started with the same source
    settings: writes each snapshot the daily query drops as late, with the
    watermark that rejected it, under `late_path/rows`.  When `schema` has
    an `arrived_at` column, lateness is judged per arrival time."""
    stream = timed_source(spark, input_path, max_files_per_trigger, schema, **(reader_options or {}))
    arrival = "arrived_at" if "arrived_at" in schema.fieldNames() else None
    fn = _late_rows_writer(late_path, _parse_duration(size), _parse_duration(delay), arrival)
    return start_stream(stream, fn, None, checkpoint, "append", trigger_seconds, available_now)
