"""Batch jobs over timed snapshots against their SQL statements."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from audiflux.operators.timed import membership_periods, segment_journeys, sliding_reach
from audiflux.plans import sql_statement, timed
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of

JOBS = [
    "daily_segment_reach",
    "backfill_daily_visitors",
    "visitor_first_last_seen",
    "segment_daily_churn",
    "visitor_activity_sessions",
    "sliding_segment_reach",
    "build_membership_periods",
    "segment_journeys",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    df = getattr(timed, name)(spark, tables)
    assert_matches_sql(df, sql_statement(name), tables, f"{name}@{folder}")


def test_backfill_overwrites_only_present_days(spark, data_dir, tmp_dir):
    tables = os.path.join(data_dir, "odd")
    full = timed.backfill_daily_visitors(spark, tables)
    out = os.path.join(tmp_dir, "daily")
    timed.write_daily_visitors(full, out)
    first_day = full.agg({"day": "min"}).collect()[0][0]
    one_day = full.where(full.day == first_day).limit(1)
    timed.write_daily_visitors(one_day, out)
    back = spark.read.parquet(out)
    assert back.where(back.day == first_day).count() == 1
    assert back.where(back.day != first_day).count() == full.where(full.day != first_day).count()


def test_visitor_segment_history(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        tables = os.path.join(data_dir, folder)
        assert_matches_sql(timed.visitor_segment_history(spark, tables), sql_statement("visitor_segment_history"),
                           tables, f"history@{folder}")


@pytest.mark.parametrize("name", ["daily_segment_reach", "backfill_daily_visitors", "sliding_segment_reach",
                                  "visitor_activity_sessions"])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    tables = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(timed, name)(spark, tables)
        assert_matches_sql(df, sql_statement(name), tables, f"{name}@LA")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_windows_with_gaps_between_them(spark):
    events = spark.sql("""SELECT 's' AS id, array('v') AS visitorIds, timestamp_seconds(3600 * h) AS timestamp
                          FROM VALUES (0), (3), (5), (11) AS t(h)""")
    got = sliding_reach(events, length_hours=2, slide_hours=5)
    starts = [r.s for r in got.selectExpr("unix_seconds(window_start) DIV 3600 AS s").orderBy("s").collect()]
    assert starts == [0, 5, 10]


def test_windows_are_listed_after_visitors_are_counted(spark):
    events = spark.sql("""SELECT 's' AS id, array('v', concat('w', h)) AS visitorIds, timestamp_seconds(3600 * h) AS timestamp
                          FROM VALUES (0), (1), (40) AS t(h)""")
    got = sliding_reach(events)
    counts = {r.h: r.visitors for r in got.selectExpr("unix_seconds(window_start) DIV 3600 AS h", "visitors").collect()}
    held = {"v": (0, 1, 40), "w0": (0,), "w1": (1,), "w40": (40,)}
    want = {h: sum(any(h <= t < h + 24 for t in times) for times in held.values()) for h in range(-23, 41)}
    assert counts == {h: n for h, n in want.items() if n}
    plan = got._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert next(i for i, x in enumerate(plan) if "sequence(" in x) < next(i for i, x in enumerate(plan) if "Aggregate" in x)


def _events(spark, rows):
    """Snapshots (id, visitors, hour) on days from 2025-03-03 on."""
    start = dt.datetime(2025, 3, 3)
    times = [(i, vs, None if h is None else start + dt.timedelta(hours=h)) for i, vs, h in rows]
    return spark.createDataFrame(times, "id STRING, visitorIds ARRAY<STRING>, timestamp TIMESTAMP")


def _hours(df, *columns):
    micros = [F.expr(f"(unix_micros({c}) - unix_micros(TIMESTAMP '2025-03-03 00:00:00')) / 3600000000").alias(c) for c in columns]
    return df.select(*[c for c in df.columns if c not in columns], *micros)


def test_periods_end_where_a_snapshot_lacks_the_visitor(spark):
    events = _events(spark, [
        ("s", ["a", None], 0), ("s", ["b", "b"], 0), ("s", ["a"], 30), ("s", None, 60), ("s", ["a"], 61), ("s", ["a"], 61),
        ("t", ["a"], 5), (None, ["a"], 6), ("t", ["c"], None)])
    assert_same_rows(rows_of(_hours(membership_periods(events), "valid_from", "valid_to")),
                     [("s", "a", 0, 60), ("s", "a", 61, None), ("s", "b", 0, 30), ("t", "a", 5, None)])


def test_journeys_join_consecutive_moments_of_entry(spark):
    events = _events(spark, [
        ("s", ["a", "b"], 0), ("t", ["a"], 0), ("u", ["a"], 50), ("s", ["a"], 51), ("u", ["b"], 2), ("w", ["a"], 52), ("w", ["c"], 1)])
    assert_same_rows(rows_of(segment_journeys(events)),
                     [("s", "u", 2, 26.0), ("t", "u", 1, 50.0), ("u", "w", 1, 2.0)])
