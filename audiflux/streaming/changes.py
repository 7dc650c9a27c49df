"""Who entered and who left each segment, published as snapshots arrive.

A segment's previous set is kept as streaming state, cut into `parts` by a hash
of the visitor, so that no task holds the whole set of a very large segment.
Every snapshot reaches all parts of its segment, each of which judges by itself,
and alike, whether the snapshot is stale.  Segments share their state in
`buckets`, since Python is called for every state that a micro-batch changes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from audiflux.functions.records import encode_json
from audiflux.schemas import MEMBERSHIP_CHANGE, TIMED_ARRIVAL
from audiflux.sinks.messages import message_publish_stream
from audiflux.sources.json_files import json_stream_scan

PARTS = 8
BUCKETS = 1000

#: Changes that are passed on together, at least.
_CHANGES = 10_000
_CHANGE = ["id", "visitorId", "time", "change"]


def _apply_snapshots(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes from the snapshots of one part of a bucket's segments, each in order of arrival."""
    known = {i: (time, members) for i, time, members in zip(*state.get)} if state.exists else {}
    snapshots: dict[tuple[str, int, int], set[str]] = {}
    for frame in rows:
        for i, arrived, time, visitors in zip(frame["id"], frame["arrived"], frame["time"], frame["visitors"]):
            snapshots.setdefault((i, arrived, time), set()).update(visitors)
    changes = []
    for i, arrived, time in sorted(snapshots):
        visitors = snapshots[i, arrived, time]
        latest, members = known.get(i, (None, ()))
        if latest is not None and time <= latest:
            continue
        members = set(members)
        changes += [(i, v, time, "entered") for v in visitors - members]
        changes += [(i, v, time, "left") for v in members - visitors]
        known[i] = time, list(visitors)
        if len(changes) >= _CHANGES:
            yield pd.DataFrame(changes, columns=_CHANGE)
            changes = []
    if changes:
        yield pd.DataFrame(changes, columns=_CHANGE)
    state.update((list(known), [time for time, _ in known.values()], [members for _, members in known.values()]))


def membership_changes(snapshots: DataFrame, parts: int = PARTS, buckets: int = BUCKETS) -> DataFrame:
    """Stream of (id, visitorId, timestamp, change) from a stream of (id,
    visitorIds, timestamp, arrived_at).

    Rows equal in id, timestamp and arrived_at are one snapshot.  A segment's
    snapshots are taken by arrival; one that is not later than all applied
    before is stale and changes nothing.  Rows without an id or a timestamp are
    ignored.  `parts` and `buckets` must stay the same for the life of a checkpoint."""
    visitors = F.coalesce(F.filter("visitorIds", lambda v: v.isNotNull()), F.array().cast("array<string>"))
    timed = snapshots.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "id", F.unix_micros("timestamp").alias("time"), F.unix_micros("arrived_at").alias("arrived"),
        visitors.alias("visitors"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    own = F.filter("visitors", lambda v: F.pmod(F.xxhash64(v), F.lit(parts)) == F.col("part"))
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets))
    changes = timed.withColumn("visitors", own).withColumn("bucket", bucket).groupBy("bucket", "part").applyInPandasWithState(
        _apply_snapshots, "id STRING, visitorId STRING, time LONG, change STRING",
        "ids ARRAY<STRING>, latest ARRAY<LONG>, members ARRAY<ARRAY<STRING>>", "append", GroupStateTimeout.NoTimeout)
    return changes.select("id", "visitorId", F.timestamp_micros("time").alias("timestamp"), "change")


def changes_to_messages(changes: DataFrame) -> DataFrame:
    """One (key, value) message per change, keyed by visitor: its changes stay
    in order in one partition of the topic."""
    body = F.struct("id", "visitorId", F.unix_micros("timestamp").alias("timestamp_us"), "change")
    return changes.select(F.col("visitorId").alias("key"), encode_json(body).alias("value"))


def messages_to_changes(messages: DataFrame) -> DataFrame:
    """The changes carried by messages of `changes_to_messages`."""
    body = F.from_json(F.col("value").cast("string"), "id STRING, visitorId STRING, timestamp_us LONG, change STRING")
    return messages.select(body.alias("b")).select(
        "b.id", "b.visitorId", F.timestamp_micros("b.timestamp_us").alias("timestamp"), "b.change").to(MEMBERSHIP_CHANGE)


def stream_membership_changes(
    spark: SparkSession,
    input_path: str,
    servers: str | None,
    topic: str,
    checkpoint: str,
    parts: int = PARTS,
    trigger_seconds: float | None = 60,
    available_now: bool = False,
    fmt: str = "kafka",
    path: str | None = None,
    max_files_per_trigger: int | None = None,
    reader_options: dict | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Publish to `topic` which visitors entered or left each segment whose
    snapshots arrive as files in `input_path`.  State and progress are in the
    checkpoint, so a restarted query goes on from the last set it compared."""
    stream = json_stream_scan(spark, input_path, TIMED_ARRIVAL, max_files_per_trigger, **(reader_options or {}))
    messages = changes_to_messages(membership_changes(stream, parts, buckets))
    return message_publish_stream(messages, servers, topic, checkpoint, fmt, path,
                                  trigger_seconds=trigger_seconds, available_now=available_now)
