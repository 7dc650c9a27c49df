"""Message topic sources.

With `fmt="kafka"` the stream comes from Spark's Kafka source (the
connector must be on the classpath).  With `fmt="parquet"` a folder of
Parquet files holding the columns a topic source yields stands in for the
topic: each new file is a new slice of the log, read once per checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.schemas import RAW_MESSAGE


def kafka_options(servers: str, topics, starting_offsets: str = "latest", extra: dict | None = None) -> dict:
    """Options for Spark's Kafka source subscribing to `topics`."""
    if isinstance(topics, str):
        topics = [topics]
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    opts.update(extra or {})
    return opts


def message_stream_scan(
    spark: SparkSession,
    servers: str | None,
    topics,
    starting_offsets: str = "latest",
    fmt: str = "kafka",
    path: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Raw message stream: key, value (binary) and the topic position.

    `starting_offsets` applies to a new query; a restarted query resumes
    from its checkpoint.  The Parquet stand-in always starts at the
    earliest file."""
    if isinstance(topics, str):
        topics = [topics]
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(
            **kafka_options(servers, topics, starting_offsets, options)
        ).load()
    if fmt != "parquet" or not path:
        raise ValueError("fmt must be 'kafka', or 'parquet' with a path")
    r = spark.readStream.schema(RAW_MESSAGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = r.parquet(path)
    return df.where(F.col("topic").isin(list(topics))) if topics else df
