"""Audiences by definition, reach planning, id clean-up, erasure and the
rebuild of visitor lists from raw exports."""

import os
from collections import defaultdict

import pytest

from audiflux.operators import audiences
from audiflux.operators.segment_files import dated_lines, latest_exports
from audiflux.plans import audience, segment_files, sql_statement, topics
from audiflux.sinks.tables import older_versions, read_current, replace_table
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of

SEGMENTS = "id STRING, visitorIds ARRAY<STRING>"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job", [audience.build_audiences, audience.clean_segment_lists, audience.erase_visitors,
                                 topics.redrive_retry_messages])
def test_matches_sql(spark, data_dir, folder, job):
    tables = os.path.join(data_dir, folder)
    assert_matches_sql(job(spark, tables), sql_statement(job.__name__), tables, job.__name__)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reach_plan_is_greedy(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    members = defaultdict(set)
    for r in audience.segment_lists(spark, tables).collect():
        if r.id is not None:
            members[r.id] |= {v for v in r.visitorIds or [] if v is not None}
    expected, reached = [], set()
    while len(expected) < 20:
        best = min(members, key=lambda s: (-len(members[s] - reached), s.encode()))
        added = len(members[best] - reached)
        if not added:
            break
        reached |= members[best]
        expected.append((len(expected) + 1, best, added, len(reached)))
    assert rows_of(audience.plan_segment_reach(spark, tables)) == expected


def test_reach_plan_of_nothing(spark):
    assert audiences.plan_reach(spark.createDataFrame([("a", None), (None, ["x"])], SEGMENTS)).count() == 0


def test_audience_needs_segments_to_include(spark):
    segments = spark.createDataFrame([("a", ["x"])], SEGMENTS)
    with pytest.raises(ValueError, match="needs segment ids"):
        audiences.build_audiences(segments, {"nobody": {"none": ["a"]}})


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    once = audience.clean_segment_lists(spark, odd_dir)
    assert_same_rows(rows_of(audiences.clean_segments(once)), rows_of(once))


def test_erasure_keeps_order_nulls_and_repeats(spark):
    segments = spark.createDataFrame(
        [("s", ["b", None, " A\t", "b", "a"]), ("s", None), (None, ["A"]), ("t", []), ("s", None)], SEGMENTS)
    requests = spark.createDataFrame([("a ",), ("A",), (" ",), (None,)], "id STRING")
    got = rows_of(audiences.erase_from_segments(segments, requests))
    assert_same_rows(got, [("s", ["b", None, "b"]), ("s", None), (None, []), ("t", []), ("s", None)])
    visitors = spark.createDataFrame([(" a", ["s"]), ("b", ["s"]), (None, ["s"])], "id STRING, segmentIds ARRAY<STRING>")
    assert_same_rows(rows_of(audiences.erase_rows(visitors, requests)), [("b", ["s"]), (None, ["s"])])


def test_latest_export_of_each_segment_counts(spark):
    def line(day, segment, *visitors):
        return f"in/{day}/f.jsonl", 1, f'{{"id":"{segment}","visitorIds":{list(visitors)}}}'.replace("'", '"')

    lines = spark.createDataFrame(
        [line("dt=2024-01-01", "a", "x", "y"), line("dt=2024-01-02", "a", "y"), line("dt=2024-01-02", "a", "z", "z"),
         line("dt=2024-01-01", "b", "y"), line("dt=2024-01-01", "c", "y"), line("dt=2024-01-03", "c"),
         line("dt=2024-02-30", "d", "y"), line("dt=2024-01-01/dt=2024-01-02", "d", "y"), line("new", "d", "y"),
         ("in/dt=2024-01-09", 1, '{"id":"d","visitorIds":[]}'), ("in/dt=2024-01-09/f", 1, "{")],
        "path STRING, line_no INT, line STRING")
    checked = dated_lines(lines)
    kept = latest_exports(checked.where("reason IS NULL"))
    assert_same_rows(rows_of(kept), [("a", ["y"]), ("a", ["z", "z"]), ("b", ["y"]), ("c", [])])
    assert sorted(r.reason for r in checked.where("reason IS NOT NULL").collect()) == ["malformed"] + ["no_export_day"] * 4


def test_rebuild_writes_table_and_quarantine(spark, odd_dir, tmp_dir):
    table, bad = os.path.join(tmp_dir, "visitors"), os.path.join(tmp_dir, "bad")
    got = segment_files.rebuild_visitors_from_exports(spark, odd_dir, table, bad)
    assert_same_rows(rows_of(read_current(spark, table)), rows_of(got))
    failing = segment_files.validate_segment_files(spark, odd_dir)
    assert spark.read.parquet(bad).join(failing, ["path", "line_no", "reason"]).count() >= failing.count() > 0


def test_refresh_keeps_the_old_table_readable(spark, odd_dir, tmp_dir):
    root = os.path.join(tmp_dir, "visitors")
    old = replace_table(spark.createDataFrame([("v", ["s"])], "visitorId STRING, segmentIds ARRAY<STRING>"), root)
    new = audience.refresh_visitor_lists(spark, odd_dir, root)
    assert older_versions(spark, root) == [old]
    assert_same_rows(rows_of(read_current(spark, root)), rows_of(new))
    assert spark.read.parquet(old).count() == 1


def test_failing_messages_are_kept_whole(spark, odd_dir, tmp_dir):
    bad, unparsed = os.path.join(tmp_dir, "bad"), os.path.join(tmp_dir, "unparsed")
    failing = topics.validate_messages(spark, odd_dir, bad)
    assert spark.read.parquet(bad).columns == [*topics.topic_messages(spark, odd_dir).columns, "reason"]
    assert spark.read.parquet(bad).count() == failing.count() > 0
    parsed = topics.parse_message_records(spark, odd_dir, unparsed)
    assert parsed.count() + spark.read.parquet(unparsed).count() == topics.topic_messages(spark, odd_dir).count()


def test_redriven_messages_are_not_found_again(spark, tmp_dir):
    rows = [("audience.records.retry", b"k", b"\xff"), ("audience.records.retry", b"k", b"\xff"),
            ("audience.records.retry", None, None), ("audience.records.retry", b"", None), ("audience.records", None, None)]
    messages = spark.createDataFrame(rows, "topic STRING, key BINARY, value BINARY")
    messages.write.parquet(os.path.join(tmp_dir, "topic_messages.parquet"))
    sent = os.path.join(tmp_dir, "sent")
    got = topics.redrive_retry_messages(spark, tmp_dir, path=sent)
    assert_same_rows(rows_of(got), [(b"k", b"\xff"), (b"", None)])
    assert_same_rows(rows_of(spark.read.parquet(sent).select("key", "value")), rows_of(got))
    after = os.path.join(tmp_dir, "after")
    messages.unionByName(spark.read.parquet(sent).select(*messages.columns)).write.parquet(f"{after}/topic_messages.parquet")
    assert topics.redrive_retry_messages(spark, after).count() == 0
