"""Audience jobs over segment exports (`segment_lists`) and partial visitor
lists (`visitor_partials`)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.operators import aggregate, audiences, changes, profile
from audiflux.operators.membership import segment_memberships as _memberships
from audiflux.operators.objects import object_members
from audiflux.operators.segment_files import with_checks
from audiflux.session import work_folder
from audiflux.sinks.tables import replace_table, written
from audiflux.sources.tables import read_table


def segment_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_lists", ["id", "visitorIds"])


def visitor_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visitor_partials", ["id", "segmentIds"])


def segment_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One membership row (visitor id, segmentId) per list element."""
    return _memberships(segment_lists(spark, tables_dir))


def visitors_from_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships grouped by visitor, segment ids joined with ';'."""
    return aggregate.visitors_from_memberships(_memberships(segment_lists(spark, tables_dir)))


def merge_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial visitor lists merged into one sorted list per visitor."""
    return aggregate.merge_memberships(visitor_partials(spark, tables_dir))


def invert_segments_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor value, its distinct segment ids."""
    return aggregate.invert_distinct(segment_lists(spark, tables_dir))


def segments_from_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor lists turned back into segment lists."""
    return aggregate.segments_from_visitors(visitor_partials(spark, tables_dir))


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, list entries and distinct visitors per segment id."""
    return profile.segment_sizes(segment_lists(spark, tables_dir))


def visitor_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships and distinct segments per visitor."""
    return profile.visitor_segment_counts(segment_lists(spark, tables_dir))


def top_visitors_by_segments(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The visitors found in the most distinct segments."""
    return profile.top_visitors_by_segments(segment_lists(spark, tables_dir), n)


def segment_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments per power-of-two size bucket."""
    return profile.size_histogram(segment_lists(spark, tables_dir))


def segment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts over segment exports."""
    return profile.quality_report(segment_lists(spark, tables_dir))


def visitor_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments added and removed per visitor by the latest export."""
    return changes.list_changes(visitor_partials(spark, tables_dir), segment_lists(spark, tables_dir))


def refresh_visitor_lists(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Visitor lists after upserting the latest export, as the new version of
    the visitor table at `table_root` (by default a new table).  Readers keep
    the old version until the new one is complete."""
    fresh = changes.refresh_lists(visitor_partials(spark, tables_dir), segment_lists(spark, tables_dir))
    return spark.read.parquet(replace_table(fresh, table_root or work_folder(spark, "visitor-lists")))


#: Sample definitions: who to win back, who uses the app, and who to win.
AUDIENCES = {
    "winback": {"any": ["sg_cart_abandoners_7d", "sg_returning_30d"], "none": ["sg_high_value_buyers"]},
    "active_app_users": {"all": ["sg_mobile_app_users", "sg_returning_30d"]},
    "prospects": {"all": ["sg_all_known_visitors"], "none": ["sg_newsletter_optin", "sg_high_value_buyers"]},
}


def build_audiences(spark: SparkSession, tables_dir: str, definitions: Mapping = AUDIENCES) -> DataFrame:
    """Visitors of each audience definition."""
    return audiences.build_audiences(segment_lists(spark, tables_dir), definitions)


def plan_segment_reach(spark: SparkSession, tables_dir: str, picks: int = 20) -> DataFrame:
    """The segments that together reach most visitors, in picking order."""
    return audiences.plan_reach(segment_lists(spark, tables_dir), picks)


def clean_segment_lists(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Segments merged under one spelling of their ids and visitors.  Rows
    whose id is null or blank go to the new folder `quarantine`."""
    segments = segment_lists(spark, tables_dir)
    written(segments.where(audiences.clean_id("id").isNull()), quarantine or work_folder(spark, "segments-without-id"))
    return audiences.clean_segments(segments)


def _barely_known(visitors: DataFrame) -> DataFrame:
    """Ids of visitor lists with fewer than two segments."""
    return visitors.where(F.col("segmentIds").isNull() | (F.size("segmentIds") < 2)).select("id")


def erase_visitors(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None,
                   segments_root: str | None = None, visitors_root: str | None = None) -> DataFrame:
    """Segment lists without the visitors that asked to be erased, under any
    case or padding of their ids.

    Segment and visitor lists each become the new version of a table.  Earlier
    versions still hold the erased visitors; `sinks.tables.older_versions` names
    them for deletion.  Without `requests`, visitors with fewer than two
    segments in `visitor_partials` are erased."""
    visitors = visitor_partials(spark, tables_dir)
    if requests is None:
        requests = _barely_known(visitors)
    replace_table(audiences.erase_rows(visitors, requests), visitors_root or work_folder(spark, "visitor-lists"))
    kept = audiences.erase_from_segments(segment_lists(spark, tables_dir), requests)
    return spark.read.parquet(replace_table(kept, segments_root or work_folder(spark, "segment-lists")))


def answer_access_requests(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Every segment that requested visitors are held under, in every table, with
    the number of entries.  `requests` is a table with a column `id`; without it,
    visitors with fewer than two segments in `visitor_partials` are looked up."""
    visitors = visitor_partials(spark, tables_dir)
    lines = with_checks(read_table(spark, tables_dir, "segment_lines", ["line"])).where(F.col("reason").isNull())
    events = read_table(spark, tables_dir, "segment_events", ["id", "visitorIds"])
    lists = {"segment_lists": segment_lists(spark, tables_dir), "segment_events": events, "segment_lines": lines}
    found = [df.select(F.lit(source).alias("source"), F.explode("visitorIds").alias("visitor"), F.col("id").alias("segmentId"))
             for source, df in lists.items()]
    found.append(visitors.select(F.lit("visitor_partials").alias("source"), F.col("id").alias("visitor"),
                                 F.explode_outer("segmentIds").alias("segmentId")))
    stored = object_members(read_table(spark, tables_dir, "object_puts", ["body"]))
    found.append(stored.select(F.lit("object_puts").alias("source"), "visitor", "segmentId"))
    return audiences.visitor_entries(reduce(DataFrame.unionByName, found), _barely_known(visitors) if requests is None else requests)


def export_partner_audiences(spark: SparkSession, tables_dir: str, secret: str = "partner-secret",
                             smallest: int = 20) -> DataFrame:
    """Segments for a partner, with a pseudonym for each visitor and without
    audiences of fewer than `smallest`.  The default secret is for trials only:
    with it, anyone can make the same pseudonyms."""
    return audiences.pseudonymous_audiences(segment_lists(spark, tables_dir), secret, smallest)
