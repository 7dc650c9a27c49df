"""Operators over raw topic rows (key, value, topic, partition, offset,
timestamp, timestampType).

Record parsing uses Spark's VARIANT type: each value is parsed once on the
JVM, and `schema_of_variant` tells a JSON string from a
number, a missing field from a JSON null, and an object from an array,
which a typed `from_json` cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiflux.functions.text import decode_utf8, utf8_length
from audiflux.sources.json_files import one_object
from audiflux.functions.time import hour_start

POSITION = ["topic", "partition", "offset"]


def _vtype(v: Column, path: str) -> Column:
    """Type name of the JSON at `path` ('STRING', 'BIGINT', 'VOID' for a JSON
    null, ...), or null when missing.  Use on scalar fields only: the name
    of a container's type spells out its whole content."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _present(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()


def _json_null(v: Column, path: str) -> Column:
    return F.is_variant_null(F.variant_get(v, path, "variant"))


def _is_object(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "map<string,variant>").isNotNull()


def parse_object(text: Column) -> Column:
    """The parsed value when `text` is exactly one JSON object, else null."""
    return one_object(text, "variant")


def with_parsed(parsed: Column, fn) -> Column:
    """`fn(parsed)` with the value parsed once: the lambda keeps Catalyst
    from inlining the parse into every reference when it pushes filters
    below the projection."""
    return F.transform(F.array(parsed), fn)[0]


def record_of(v: Column) -> Column:
    """Record fields of a parsed object (null when `v` is null).

    record_id and header are kept only when they are JSON strings; footers
    is the array in order (numbers as their JSON text, nulls kept), empty
    when missing and null when null or not an array; header and footers are
    null when body is missing, null or not an object."""
    body_obj = _is_object(v, "$.body")
    footers = (
        F.when(~body_obj, F.lit(None))
        .when(~_present(v, "$.body.footers"), F.array().cast("array<string>"))
        .otherwise(F.try_variant_get(v, "$.body.footers", "array<string>"))
    )
    return F.when(v.isNotNull(), F.struct(
        F.when(_vtype(v, "$.id") == "STRING", F.variant_get(v, "$.id", "string")).alias("record_id"),
        F.when(body_obj & (_vtype(v, "$.body.header") == "STRING"),
               F.variant_get(v, "$.body.header", "string")).alias("header"),
        footers.cast("array<string>").alias("footers"),
    ))


def parse_records(raw: DataFrame) -> DataFrame:
    """Rows whose value is one JSON object, as records with their position."""
    rec = with_parsed(parse_object(decode_utf8("value")), record_of)
    return (
        raw.select(*POSITION, "timestamp", decode_utf8("key").alias("key"), _present_only(rec).alias("_r"))
        .select(*POSITION, "timestamp", "key", "_r.record_id", "_r.header", "_r.footers")
    )


def _present_only(c: Column) -> Column:
    """Explode a value into one row when it is non-null and none otherwise;
    unlike a filter, this is not pushed below the projection that computes
    it, so the value is computed once."""
    return F.explode(F.filter(F.array(c), lambda x: x.isNotNull()))


def failure_of(v: Column) -> Column:
    """The first reason a topic row is unfit for keyed archiving or record
    parsing, null when it passes; `v` is `parse_object` of its value."""
    in_body = _is_object(v, "$.body")
    footers_are_strings = F.forall(
        F.try_variant_get(v, "$.body.footers", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING")
    bad_body = _present(v, "$.body") & ~_json_null(v, "$.body") & ~in_body
    bad_header = in_body & _present(v, "$.body.header") & ~_json_null(v, "$.body.header") & (
        _vtype(v, "$.body.header") != "STRING")
    bad_footers = in_body & _present(v, "$.body.footers") & ~_json_null(v, "$.body.footers") & ~F.coalesce(
        footers_are_strings, F.lit(False))
    bad_record = (F.coalesce(_vtype(v, "$.id"), F.lit("")) != "STRING") | bad_body | bad_header | bad_footers
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("key").isNull(), "null_key")
        .when(F.octet_length("key") == 0, "empty_key")
        .when(~F.is_valid_utf8(F.col("value").cast("string")), "bad_utf8")
        .when(v.isNull(), "not_json")
        .when(bad_record, "bad_record")
    )


def failure_reason() -> Column:
    """`failure_of` over the row's own value."""
    return with_parsed(parse_object(decode_utf8("value")), failure_of)


def failing(raw: DataFrame) -> DataFrame:
    """The topic rows that fail, with their first `reason`."""
    return raw.select("*", _present_only(failure_reason()).alias("reason"))


def without_object(raw: DataFrame) -> DataFrame:
    """The topic rows whose value is not one JSON object, with a `reason`."""
    reason = with_parsed(parse_object(decode_utf8("value")), lambda v: F.when(v.isNull(), F.lit("not_json")))
    return raw.select("*", _present_only(F.when(F.col("value").isNull(), "null_value").otherwise(reason)).alias("reason"))


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per topic position; redelivered copies are identical."""
    return raw.dropDuplicates(POSITION)


def offset_ranges(raw: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, gaps, repeats
    and latest timestamp."""
    return (
        raw.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.countDistinct("offset").alias("messages"),
            F.count(F.lit(1)).alias("rows"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .select(
            "topic", "partition", "min_offset", "max_offset", "messages",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
            (F.col("rows") - F.col("messages")).alias("repeated"),
            "last_timestamp",
        )
    )


def size_by_key(raw: DataFrame) -> DataFrame:
    """Per decoded key: messages, value bytes, largest value, tombstones."""
    size = utf8_length("value")
    return raw.groupBy(decode_utf8("key").alias("key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.max(size), F.lit(0)).cast("long").alias("max_bytes"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
    )


def top_keys(raw: DataFrame, n: int = 10) -> DataFrame:
    """The `n` busiest non-null keys and their share of all rows.

    Per-key counts are combined map-side; the total is a scalar subquery
    over those counts, so the table is scanned once."""
    counts = raw.groupBy(decode_utf8("key").alias("key")).agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages")).scalar()
    top = counts.where(F.col("key").isNotNull()).orderBy(F.desc("messages"), F.asc("key")).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc("key"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def rate_anomalies(raw: DataFrame, factor: float = 3.0) -> DataFrame:
    """Hours in which a key's count exceeds mean + factor * stddev of its
    hourly counts, hours without messages counting as zero.

    Only non-empty hours are materialised; the empty hours of each key's
    span enter the statistics arithmetically."""
    hourly = (
        raw.where(F.col("key").isNotNull())
        .groupBy(decode_utf8("key").alias("key"), hour_start("timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    span_hours = (F.unix_micros(F.max("hour_start")) - F.unix_micros(F.min("hour_start"))) / F.lit(3_600_000_000) + 1
    stats = hourly.groupBy("key").agg(
        span_hours.alias("hours"),
        F.sum("messages").alias("total"),
        F.count(F.lit(1)).alias("busy_hours"),
    ).withColumn("mean", F.col("total") / F.col("hours"))
    joined = hourly.join(stats, "key")
    dev = joined.groupBy("key").agg(
        F.sum((F.col("messages") - F.col("mean")) ** 2).alias("sq"),
        F.first("hours").alias("hours"),
        F.first("busy_hours").alias("busy_hours"),
        F.first("mean").alias("mean"),
    ).select(
        "key",
        "mean",
        F.sqrt((F.col("sq") + (F.col("hours") - F.col("busy_hours")) * F.col("mean") ** 2) / F.col("hours")).alias("stddev"),
    )
    return (
        hourly.join(dev, "key")
        .where(F.col("messages") > F.col("mean") + F.lit(float(factor)) * F.col("stddev"))
        .select("key", "hour_start", "messages", "mean", "stddev")
    )


def duplicate_record_ids(records: DataFrame) -> DataFrame:
    """Record ids found at two or more distinct topic positions."""
    return (
        records.where(F.col("record_id").isNotNull())
        .dropDuplicates(POSITION)
        .groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.countDistinct("key").alias("keys"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("positions") >= 2)
    )


RECORD_COLUMNS = ["record_id", "key", "header", "footers", "timestamp", "topic", "partition", "offset"]


def latest_records(records: DataFrame) -> DataFrame:
    """One row per record id: the version with the largest (timestamp,
    offset, partition, topic).  `max_by` combines map-side, so a busy id
    never gathers its versions in one place, and the result is the same for
    any split or order of the input."""
    order = F.struct("timestamp", "offset", "partition", "topic")
    row = F.struct(*RECORD_COLUMNS)
    return (
        records.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(F.max_by(row, order).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS])
    )


def compact(raw: DataFrame) -> DataFrame:
    """Latest non-tombstone value per (topic, key) by raw key bytes.

    Each partition's largest offset for the key is found first; across
    partitions the largest timestamp wins, ties to the larger partition."""
    per_partition = (
        raw.where(F.col("key").isNotNull())
        .groupBy("topic", "key", "partition")
        .agg(F.max_by(F.struct("value", "offset", "timestamp"), F.col("offset")).alias("r"))
        .select("topic", "key", "partition", "r.value", "r.offset", "r.timestamp")
    )
    latest = per_partition.groupBy("topic", "key").agg(
        F.max_by(F.struct("value", "partition", "offset"), F.struct("timestamp", "partition")).alias("r")
    )
    return latest.select("topic", "key", "r.value", "r.partition", "r.offset").where(F.col("value").isNotNull())


def stranded(raw: DataFrame, main: str, retry: str) -> DataFrame:
    """(key, value) of messages on topic `retry` and nowhere on `main`, each
    once, compared byte by byte.  Copies are combined before the shuffle."""
    return (
        raw.where(F.col("topic").isin(main, retry))
        .groupBy("key", "value").agg(F.max(F.col("topic") == main).alias("arrived"))
        .where(~F.col("arrived")).select("key", "value")
    )
