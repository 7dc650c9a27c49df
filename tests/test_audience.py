"""Audience jobs against their SQL statements, on the dirty copy of the
tables (nulls, repeats, padded and upper-case twins) and on sf0.01."""

import os

import pytest

from audiflux.operators.membership import explode_visitors
from audiflux.plans import audience, sql_statement
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of

JOBS = [
    "segment_memberships",
    "visitors_from_memberships",
    "merge_memberships",
    "invert_segments_distinct",
    "segments_from_visitors",
    "segment_sizes",
    "visitor_segment_counts",
    "top_visitors_by_segments",
    "segment_size_histogram",
    "segment_quality_report",
    "visitor_list_changes",
    "refresh_visitor_lists",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    df = getattr(audience, name)(spark, tables)
    assert_matches_sql(df, sql_statement(name), tables, f"{name}@{folder}")


@pytest.mark.parametrize("piece", [None, 2])
def test_rows_of_a_list_are_not_held_together(spark, piece):
    rows = [("a", ["v", None, "w", "v", "x"]), ("b", []), ("c", None), (None, ["y"])]
    got = explode_visitors(spark.createDataFrame(rows, "id STRING, visitorIds ARRAY<STRING>"), piece=piece)
    assert_same_rows(rows_of(got), [(s, vs, v) for s, vs in rows for v in vs or []])
    steps = [x for x in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate" in x]
    assert steps and not any("*(" in x for x in steps)  # the mark of compiled steps, which hold them


def test_quality_report_without_ansi_mode(spark, odd_dir):
    expected = audience.segment_quality_report(spark, odd_dir).collect()
    relaxed = spark.newSession()
    relaxed.conf.set("spark.sql.ansi.enabled", "false")
    assert audience.segment_quality_report(relaxed, odd_dir).collect() == expected
