"""Command-line launcher: run a job as its own Spark application.

    spark-submit --py-files audiflux.zip audiflux/jobs.py invert-segments --input s3a://b/segments --output s3a://b/visitors
    python -m audiflux.jobs invert-segments-daily --input /landing/segments --checkpoint /ck/daily

Streaming jobs block until the query stops.  The SparkSession comes from
the submitting environment (master, memory, checkpoint folder)."""

from __future__ import annotations

import argparse
from pathlib import Path

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("audiflux").getOrCreate()


def _topic_arguments(p: argparse.ArgumentParser, table: str) -> None:
    p.add_argument("--tables", required=True, help=f"folder holding {table}.parquet")
    p.add_argument("--servers", help="broker addresses")
    p.add_argument("--format", default="kafka", choices=["kafka", "parquet"])
    p.add_argument("--path", help="with --format parquet: the folder standing in for the topic")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="audiflux.jobs")
    sub = ap.add_subparsers(dest="job", required=True)

    p = sub.add_parser("invert-segments", help="batch JSON Lines -> per-visitor CSV")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--sep", default=";")

    p = sub.add_parser("invert-segments-daily", help="streaming per-visitor daily lists")
    p.add_argument("--input", required=True)
    p.add_argument("--checkpoint")
    p.add_argument("--sink", default="console")
    p.add_argument("--path")
    p.add_argument("--window", default="1 day")
    p.add_argument("--delay", default="10 seconds")
    p.add_argument("--trigger-seconds", type=float, default=60)

    p = sub.add_parser("stream-segments", help="checkpointed pass-through of new segment files")
    p.add_argument("--input", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--sink", default="console")
    p.add_argument("--path")
    p.add_argument("--trigger-seconds", type=float, default=1)

    p = sub.add_parser("archive-messages", help="land a topic as key-partitioned JSON Lines")
    p.add_argument("--servers", required=True)
    p.add_argument("--topics", required=True, help="comma-separated")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--trigger-seconds", type=float, default=1)

    p = sub.add_parser("land-segment-files", help="land raw segment files with a quarantine")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger-seconds", type=float, default=60)

    p = sub.add_parser("stream-membership-changes", help="publish who entered or left each segment")
    p.add_argument("--input", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--servers", help="broker addresses")
    p.add_argument("--format", default="kafka", choices=["kafka", "parquet"])
    p.add_argument("--path", help="with --format parquet: the folder standing in for the topic")
    p.add_argument("--trigger-seconds", type=float, default=60)
    p.add_argument("--once", action="store_true", help="stop when the files present are done")

    p = sub.add_parser("rebuild-visitors", help="visitor table from each segment's latest export")
    p.add_argument("--tables", required=True, help="folder holding segment_lines.parquet")
    p.add_argument("--output", required=True, help="visitor table, replaced as a whole")
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("publish-records", help="send draft records as keyed JSON messages")
    _topic_arguments(p, "record_drafts")
    p.add_argument("--topic", required=True)

    p = sub.add_parser("redrive-retry-messages", help="publish what never left the retry topic")
    _topic_arguments(p, "topic_messages")
    p.add_argument("--topic", default="audience.records")
    p.add_argument("--retry-topic", default="audience.records.retry")

    p = sub.add_parser("sync-segment-objects", help="store the new and changed segments of an export as objects")
    p.add_argument("--input", required=True, help="folder of segment export files")
    p.add_argument("--base", required=True, help="location of the objects")

    p = sub.add_parser("export-partner-audiences", help="segments with a partner's pseudonyms as CSV")
    p.add_argument("--input", required=True, help="folder of segment export files")
    p.add_argument("--output", required=True)
    p.add_argument("--secret-file", required=True, help="file holding the partner's secret, which command lines would show")
    p.add_argument("--smallest", type=int, default=20)

    a = ap.parse_args(argv)
    spark = _session()
    if a.job == "sync-segment-objects":
        from audiflux.plans.objects import sync_segment_objects
        from audiflux.plans.segment_files import scan_segment_files

        sync_segment_objects(spark, scan_segment_files(spark, a.input), a.base)
        return
    if a.job == "export-partner-audiences":
        from audiflux.operators.audiences import pseudonymous_audiences
        from audiflux.plans.segment_files import scan_segment_files
        from audiflux.sinks.csv import csv_sink

        secret = Path(a.secret_file).read_text().strip()
        csv_sink(pseudonymous_audiences(scan_segment_files(spark, a.input), secret, a.smallest), a.output)
        return
    if a.job == "rebuild-visitors":
        from audiflux.plans.segment_files import rebuild_visitors_from_exports

        rebuild_visitors_from_exports(spark, a.tables, a.output, a.quarantine)
        return
    if a.job == "publish-records":
        from audiflux.plans.publishing import publish_records
        from audiflux.sinks.messages import message_publish

        message_publish(publish_records(spark, a.tables), a.servers, a.topic, a.format, a.path)
        return
    if a.job == "redrive-retry-messages":
        from audiflux.plans.topics import redrive_retry_messages

        redrive_retry_messages(spark, a.tables, a.servers, a.topic, a.retry_topic, a.format, a.path)
        return
    if a.job == "invert-segments":
        from audiflux.plans.invert import invert_segments_job

        invert_segments_job(spark, a.input, a.output, a.sep)
        return
    if a.job == "invert-segments-daily":
        from audiflux.streaming.daily import invert_segments_daily

        q = invert_segments_daily(spark, a.input, a.sink, a.path, a.checkpoint, a.window, a.delay, a.trigger_seconds)
    elif a.job == "stream-segments":
        from audiflux.streaming.segments import stream_segments

        q = stream_segments(spark, a.input, a.checkpoint, a.sink, a.path, a.trigger_seconds)
    elif a.job == "archive-messages":
        from audiflux.streaming.topics import archive_messages

        q = archive_messages(spark, a.servers, a.topics.split(","), a.output, a.checkpoint, a.starting_offsets,
                             a.trigger_seconds)
    elif a.job == "stream-membership-changes":
        from audiflux.streaming.changes import stream_membership_changes

        q = stream_membership_changes(spark, a.input, a.servers, a.topic, a.checkpoint, trigger_seconds=a.trigger_seconds,
                                      available_now=a.once, fmt=a.format, path=a.path)
    else:
        from audiflux.streaming.segments import land_segment_files

        q = land_segment_files(spark, a.input, a.table, a.quarantine, a.checkpoint, a.trigger_seconds)
    q.awaitTermination()


if __name__ == "__main__":
    main()
