"""Batch operators over timed segment snapshots (id, visitorIds, timestamp).

Days and hours are UTC buckets of the event time; no row is dropped for
arriving late, since these jobs restate history in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from audiflux.functions.time import utc_day


def timed_pairs(events: DataFrame, keep_null_visitor: bool = False, keep_null_id: bool = True) -> DataFrame:
    """(visitorId, id, timestamp) per list element of rows with an event time."""
    src = events.where(F.col("timestamp").isNotNull())
    if not keep_null_id:
        src = src.where(F.col("id").isNotNull())
    pairs = src.select(F.explode("visitorIds").alias("visitorId"), "id", "timestamp")
    return pairs if keep_null_visitor else pairs.where(F.col("visitorId").isNotNull())


def next_moments(times: DataFrame, key: str) -> DataFrame:
    """(key, timestamp, next): each distinct time of a key with the key's next
    later one, null for the last.

    Times are ordered within a day, and days by their first time, so a key
    with a large share of all rows is still spread over as many tasks as days."""
    moments = times.select(key, "timestamp").distinct().withColumn("day", utc_day("timestamp"))
    days = moments.groupBy(key, "day").agg(F.min("timestamp").alias("first"))
    after = days.select(key, "day", F.lead("first").over(Window.partitionBy(key).orderBy("day")).alias("after"))
    within = F.lead("timestamp").over(Window.partitionBy(key, "day").orderBy("timestamp"))
    return (
        moments.withColumn("within", within).join(after, [key, "day"])
        .select(key, "timestamp", F.coalesce("within", "after").alias("next"))
    )


def membership_periods(events: DataFrame) -> DataFrame:
    """(id, visitorId, valid_from, valid_to): when each visitor was in each
    segment.  A snapshot holds from its time until the segment's next one.

    Each presence is marked at its own snapshot and, as previous, at the next
    one.  Where only one of the marks stands, the visitor enters or leaves;
    only these changes are put in order, not all snapshots."""
    rows = events.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    held = timed_pairs(rows).distinct().join(next_moments(rows, "id"), ["id", "timestamp"])
    marks = held.select("id", "visitorId", F.explode(F.array(
        F.struct("timestamp", F.lit(1).alias("cur"), F.lit(0).alias("prev")),
        F.struct(F.col("next").alias("timestamp"), F.lit(0).alias("cur"), F.lit(1).alias("prev")))).alias("m"))
    changes = (
        marks.select("id", "visitorId", "m.*").where(F.col("timestamp").isNotNull())
        .groupBy("id", "visitorId", "timestamp").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
        .where(F.col("cur") != F.col("prev"))
    )
    until = F.lead("timestamp").over(Window.partitionBy("id", "visitorId").orderBy("timestamp"))
    return (
        changes.withColumn("valid_to", until).where(F.col("cur") == 1)
        .select("id", "visitorId", F.col("timestamp").alias("valid_from"), "valid_to")
    )


def segment_journeys(events: DataFrame) -> DataFrame:
    """(from_id, to_id, visitors, mean_hours): steps of visitors from the
    segments they enter at one moment to those they enter at their next one.
    A visitor enters a segment once, when first seen there."""
    entries = timed_pairs(events, keep_null_id=False).groupBy("visitorId", "id").agg(F.min("timestamp").alias("timestamp"))
    left = entries.join(next_moments(entries, "visitorId").where(F.col("next").isNotNull()), ["visitorId", "timestamp"])
    hours = (F.unix_micros("next") - F.unix_micros("timestamp")) / F.lit(3_600_000_000)
    steps = left.select("visitorId", F.col("id").alias("from_id"), "next", hours.alias("hours")).join(
        entries.select("visitorId", F.col("id").alias("to_id"), F.col("timestamp").alias("next")), ["visitorId", "next"])
    return steps.groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("visitors"), F.avg("hours").alias("mean_hours"))


def daily_reach(events: DataFrame) -> DataFrame:
    """Per (segment, UTC day): snapshots seen and distinct visitors."""
    x = (
        events.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
        .select("id", utc_day("timestamp").alias("day"), F.posexplode_outer("visitorIds").alias("pos", "v"))
    )
    return x.groupBy("id", "day").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("snapshots"),
        F.countDistinct("v").alias("visitors"),
    )


def backfill_daily(events: DataFrame) -> DataFrame:
    """Per (visitor value, UTC day): distinct non-null segment ids, late
    rows included."""
    return (
        timed_pairs(events, keep_null_visitor=True)
        .groupBy("visitorId", utc_day("timestamp").alias("day"))
        .agg(F.array_sort(F.collect_set("id")).alias("segmentIds"))
    )


def first_last_seen(events: DataFrame) -> DataFrame:
    """Per visitor: first and last event time, active UTC days, distinct segments."""
    return (
        timed_pairs(events)
        .groupBy("visitorId")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.countDistinct(utc_day("timestamp")).alias("active_days"),
            F.countDistinct("id").alias("segments"),
        )
    )


def daily_churn(events: DataFrame) -> DataFrame:
    """Per (segment, day): visitors present, entered since the previous day,
    and left.

    Each presence (segment, visitor, day) is emitted for its own day and,
    marked as "previous", for the next day; one shuffle on (segment,
    visitor, day) pairs them up and a second, map-side combined, counts."""
    present = (
        timed_pairs(events, keep_null_id=False)
        .select("id", "visitorId", utc_day("timestamp").alias("day"))
        .distinct()
    )
    marks = present.select("id", "visitorId", "day", F.lit(1).alias("cur"), F.lit(0).alias("prev")).unionByName(
        present.select("id", "visitorId", F.date_add("day", 1).alias("day"), F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    )
    both = marks.groupBy("id", "visitorId", "day").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    return both.groupBy("id", "day").agg(
        F.sum("cur").cast("long").alias("visitors"),
        F.count(F.when((F.col("cur") == 1) & (F.col("prev") == 0), 1)).alias("entered"),
        F.count(F.when((F.col("cur") == 0) & (F.col("prev") == 1), 1)).alias("left"),
    )


def activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize visitors: a gap of `gap_minutes` or more starts a session.

    Time is cut into buckets one gap wide.  Within a bucket every pair is
    less than a gap after the bucket's first pair, so a session can start
    only at a bucket's first pair, and only when the previous bucket is
    empty or ended a gap or more before.  Bucket summaries are combined
    map-side, and the per-visitor ordering runs over buckets, not pairs:
    a visitor present in a third of all lists still has at most one
    bucket per gap of the time span."""
    gap_us = int(gap_minutes) * 60_000_000
    pairs = timed_pairs(events).select(
        "visitorId", "id", "timestamp", F.floor(F.unix_micros("timestamp") / F.lit(gap_us)).alias("bucket")
    )
    buckets = pairs.groupBy("visitorId", "bucket").agg(
        F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")
    )
    prev = buckets.select(
        "visitorId", (F.col("bucket") + 1).alias("bucket"), F.col("hi").alias("prev_hi")
    )
    starts = buckets.join(prev, ["visitorId", "bucket"], "left").select(
        "visitorId",
        "bucket",
        (F.col("prev_hi").isNull() | (F.col("lo") - F.col("prev_hi") >= gap_us)).alias("is_start"),
    )
    w = Window.partitionBy("visitorId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    session_of = starts.select(
        "visitorId", "bucket", F.last(F.when(F.col("is_start"), F.col("bucket")), ignorenulls=True).over(w).alias("session")
    )
    gap = F.make_dt_interval(mins=F.lit(int(gap_minutes)))
    return (
        pairs.join(session_of, ["visitorId", "bucket"])
        .groupBy("visitorId", "session")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("pairs"),
            F.countDistinct("id").alias("segments"),
        )
        .select(
            "visitorId",
            "session_start",
            (F.col("last_ts") + gap).alias("session_end"),
            "pairs",
            "segments",
        )
    )


def sliding_reach(events: DataFrame, length_hours: int = 24, slide_hours: int = 1) -> DataFrame:
    """Distinct visitors per segment over windows of `length_hours` starting
    on every multiple of `slide_hours` (UTC, epoch-aligned).

    A pair in hour h lies in the windows starting in [h - length + 1, h].
    Each (segment, visitor)'s distinct hours are merged into runs (a gap of
    more than `length_hours` starts a new run; the ordering is over at most
    the hours of the time span).  A run counts up at the first window it covers
    and down after the last, so a segment's visitors change only there, and no
    row is made for each visitor and window."""
    length, slide = int(length_hours), int(slide_hours)
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    hourly = timed_pairs(events, keep_null_id=False).select("id", "visitorId", hour.alias("h")).distinct()
    w = Window.partitionBy("id", "visitorId").orderBy("h")
    gap = F.col("h") - F.lag("h").over(w)
    runs = (
        hourly.withColumn("new", F.when(gap.isNull() | (gap > length), 1).otherwise(0))
        .withColumn("run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "visitorId", "run")
        .agg(F.min("h").alias("a"), F.max("h").alias("b"))
    )
    first = F.ceil((F.col("a") - length + 1) / F.lit(slide)) * slide
    last = F.floor(F.col("b") / F.lit(slide)) * slide
    # With a slide longer than the window, a run can lie between two windows.
    edges = runs.where(first <= last).select("id", F.explode(F.array(
        F.struct(first.alias("s"), F.lit(1).alias("step")), F.struct((last + slide).alias("s"), F.lit(-1).alias("step")))).alias("e"))
    changes = edges.groupBy("id", "e.s").agg(F.sum("e.step").alias("step")).where(F.col("step") != 0)
    w = Window.partitionBy("id").orderBy("s")
    levels = (
        changes.withColumn("visitors", F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next", F.lead("s").over(w)).where(F.col("visitors") > 0)
    )
    counted = levels.select("id", F.explode(F.sequence("s", F.col("next") - slide, F.lit(slide).cast("long"))).alias("s"), "visitors")
    hours_to_ts = F.lit(3_600_000_000)
    return counted.select(
        "id",
        F.timestamp_micros(F.col("s") * hours_to_ts).alias("window_start"),
        F.timestamp_micros((F.col("s") + length) * hours_to_ts).alias("window_end"),
        "visitors",
    )


def visitor_segment_history(events: DataFrame) -> DataFrame:
    """Per (visitor, segment) seen in timed snapshots: first and last UTC
    day, active days and snapshots listing the pair."""
    pairs = timed_pairs(events, keep_null_id=False).withColumn("day", utc_day("timestamp"))
    return pairs.groupBy("visitorId", "id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").alias("active_days"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def export_changes(exports: DataFrame) -> DataFrame:
    """Per (segment, export day): distinct visitors exported that day, and
    those added and removed since the segment's previous export day.

    `exports` holds (id, visitorIds, export_day).  A segment's export days
    are few (one per day of the span), so ordering them per segment is
    cheap; each presence is then emitted for its own day and, marked as
    previous, for the segment's next export day."""
    present = (
        exports.where(F.col("id").isNotNull())
        .select("id", "export_day", F.explode("visitorIds").alias("visitorId"))
        .where(F.col("visitorId").isNotNull())
        .distinct()
    )
    days = exports.where(F.col("id").isNotNull()).select("id", "export_day").distinct()
    nxt = days.withColumn("next_day", F.lead("export_day").over(Window.partitionBy("id").orderBy("export_day")))
    marks = present.select("id", "visitorId", "export_day", F.lit(1).alias("cur"), F.lit(0).alias("prev")).unionByName(
        present.join(nxt.where(F.col("next_day").isNotNull()), ["id", "export_day"])
        .select("id", "visitorId", F.col("next_day").alias("export_day"), F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    )
    both = marks.groupBy("id", "visitorId", "export_day").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    counted = both.groupBy("id", "export_day").agg(
        F.sum("cur").cast("long").alias("visitors"),
        F.count(F.when((F.col("cur") == 1) & (F.col("prev") == 0), 1)).alias("added"),
        F.count(F.when((F.col("cur") == 0) & (F.col("prev") == 1), 1)).alias("removed"),
    )
    return days.join(counted, ["id", "export_day"], "left").select(
        "id", "export_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("visitors", "added", "removed")],
    )
