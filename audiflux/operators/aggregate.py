"""Grouping operators over memberships and visitor lists.

All of them aggregate with partial (map-side) aggregation, so a hot key
reaches the final reducer as one pre-combined buffer per map task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.functions.text import join_ids
from audiflux.operators.membership import explode_visitors


def collect_segments(pairs: DataFrame, key: str = "visitorId", value: str = "id") -> DataFrame:
    """(key, value) pairs -> (key, sorted list of non-null values).

    Duplicates stay; null values are skipped, so a key seen only with null
    values gets an empty list."""
    return pairs.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("segmentIds"))


def invert(segments: DataFrame, sep: str | None = ";") -> DataFrame:
    """Segments -> one row per visitor value with the ids of the segments
    holding it, once per occurrence, sorted; joined with `sep` unless
    `sep` is None."""
    pairs = explode_visitors(segments).select("visitorId", "id")
    out = collect_segments(pairs)
    if sep is not None:
        out = out.select("visitorId", join_ids("segmentIds", sep).alias("segmentIds"))
    return out


def invert_distinct(segments: DataFrame) -> DataFrame:
    """Segments -> one row per visitor value with its distinct non-null
    segment ids, sorted."""
    return (
        explode_visitors(segments)
        .groupBy("visitorId")
        .agg(F.array_sort(F.collect_set("id")).alias("segmentIds"))
    )


def visitors_from_memberships(memberships: DataFrame, sep: str = ";") -> DataFrame:
    """Memberships (id = visitor, segmentId) -> (id, joined segment ids)."""
    out = collect_segments(memberships, key="id", value="segmentId")
    return out.select("id", join_ids("segmentIds", sep).alias("segmentIds"))


def merge_memberships(partials: DataFrame) -> DataFrame:
    """Merge partial visitor lists into one list per visitor id.

    Lists are concatenated (duplicates and null elements kept, null lists
    adding nothing) and sorted with nulls first.  Merging is associative, so
    partial results can be merged again."""
    return partials.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("segmentIds"))).alias("segmentIds")
    )


def segments_from_visitors(visitors: DataFrame) -> DataFrame:
    """Visitor lists -> one row per non-null segment with the ids of the
    visitor rows naming it, once per occurrence, sorted; null ids skipped."""
    return (
        visitors.select(F.col("id").alias("visitor"), F.explode("segmentIds").alias("seg"))
        .where(F.col("seg").isNotNull())
        .groupBy(F.col("seg").alias("id"))
        .agg(F.sort_array(F.collect_list("visitor")).alias("visitorIds"))
    )
