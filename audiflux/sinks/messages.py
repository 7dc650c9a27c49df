"""Message topic sinks: send (key, value) rows as keyed messages.

With `fmt="kafka"` rows go through Spark's Kafka sink (the connector must
be on the classpath): delivery is at-least-once, since a retried task may
send its rows again.  With `fmt="parquet"` a folder stands in for the
topic: rows are appended with the columns a topic source yields, the
partition chosen by hashing the key (a null key picks a random one)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.schemas import RAW_MESSAGE
from audiflux.streaming.common import batch_writer, start_stream


def _as_topic_rows(messages: DataFrame, topic: str, partitions: int) -> DataFrame:
    key = F.col("key").cast("binary")
    part = F.when(key.isNull(), F.floor(F.rand() * partitions)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions)))
    return messages.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    ).to(RAW_MESSAGE)


def message_publish(
    messages: DataFrame,
    servers: str | None,
    topic: str,
    fmt: str = "kafka",
    path: str | None = None,
    partitions: int = 12,
    options: dict | None = None,
) -> None:
    """Send a table of (key, value) rows, text or bytes, to `topic`."""
    if fmt == "kafka":
        (messages.select("key", "value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).options(**(options or {})).save())
        return
    if fmt != "parquet" or not path:
        raise ValueError("fmt must be 'kafka', or 'parquet' with a path")
    _as_topic_rows(messages, topic, partitions).write.mode("append").parquet(path)


def message_publish_stream(
    messages: DataFrame,
    servers: str | None,
    topic: str,
    checkpoint: str,
    fmt: str = "kafka",
    path: str | None = None,
    partitions: int = 12,
    trigger_seconds: float | None = None,
    available_now: bool = False,
    options: dict | None = None,
):
    """Send a stream of (key, value) rows to `topic`; returns the query.  In
    the Parquet stand-in each micro-batch has a folder of its own, replaced if
    the batch is retried, and offsets count anew in each."""
    if fmt == "kafka":
        return start_stream(messages.select("key", "value"), "kafka", None, checkpoint, "append", trigger_seconds, available_now,
                            options={"kafka.bootstrap.servers": servers, "topic": topic, **(options or {})})
    if fmt != "parquet" or not path:
        raise ValueError("fmt must be 'kafka', or 'parquet' with a path")
    append = batch_writer(path)
    return start_stream(messages, lambda batch, batch_id: append(_as_topic_rows(batch, topic, partitions), batch_id),
                        None, checkpoint, "append", trigger_seconds, available_now)
