"""Estimates checked against exact answers computed by DuckDB, within the
promised bounds."""

import math
import os

import pytest

from audiflux.operators import sketches
from audiflux.plans import estimates
from tests.helpers import duck

FOLDERS = ["odd", "sf0.01", "sf0.1"]
PAIRS = "SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l"


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_visitors(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = duck(f"SELECT count(DISTINCT v) FROM ({PAIRS})", tables)[1][0][0]
    got = estimates.approx_distinct_visitors(spark, tables).collect()[0][0]
    if exact < 1000:
        assert got == exact
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_segment_reach(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = dict(duck(
        "SELECT l.id, count(DISTINCT v) FROM segment_lists l LEFT JOIN "
        f"({PAIRS}) p ON l.id = p.s WHERE l.id IS NOT NULL GROUP BY l.id", tables)[1])
    got = {r.id: r.visitors for r in estimates.approx_segment_reach(spark, tables).collect()}
    assert set(got) == set(exact)
    big = [s for s, n in exact.items() if n >= 100]
    assert all(abs(got[s] - exact[s]) <= 1 for s, n in exact.items() if n < 100)
    assert sum(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in big) >= 0.95 * len(big)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_visitors(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    n = duck(f"SELECT count(*) FROM ({PAIRS}) WHERE s IS NOT NULL", tables)[1][0][0]
    freq = dict(duck(f"SELECT v, count(*) FROM ({PAIRS}) WHERE s IS NOT NULL AND v IS NOT NULL GROUP BY v", tables)[1])
    got = {r.visitorId: r.memberships for r in estimates.heavy_visitors_approx(spark, tables).collect()}
    assert {v for v, f in freq.items() if f >= 0.001 * n} <= set(got)
    assert all(freq[v] >= 0.0008 * n for v in got)
    assert all(abs(got[v] - freq[v]) <= 0.0002 * n for v in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_segment_size_quantiles(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    sizes = sorted(r[1] for r in duck(
        "SELECT l.id, count(DISTINCT v) FROM segment_lists l LEFT JOIN "
        f"({PAIRS}) p ON l.id = p.s WHERE l.id IS NOT NULL GROUP BY l.id", tables)[1])
    n = len(sizes)
    rows = estimates.segment_size_quantiles(spark, tables).orderBy("quantile").collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    assert [r.size for r in rows] == sorted(r.size for r in rows)
    for r in rows:
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r.size]
        assert any(abs(k / n - r.quantile) <= 0.01 for k in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sample_visitor_lists(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = {v: sorted(set(ss)) for v, ss in duck(
        f"SELECT v, list(s) FROM ({PAIRS}) WHERE v IS NOT NULL AND s IS NOT NULL GROUP BY v", tables)[1]}
    df = estimates.sample_visitor_lists(spark, tables)
    rows = df.collect()
    n = 0.01 * len(exact)
    assert abs(len(rows) - n) <= 3 * math.sqrt(n) + 1
    assert all(list(r.segmentIds) == exact[r.visitorId] for r in rows)
    assert sorted(r.visitorId for r in estimates.sample_visitor_lists(spark, tables).collect()) == sorted(
        r.visitorId for r in rows)


def test_empty_string_is_a_visitor(spark):
    segments = spark.createDataFrame([("s", ["", "a", "b", None])], "id STRING, visitorIds ARRAY<STRING>")
    assert sketches.approx_distinct_visitors(segments).first().visitors == 3
    assert sketches.approx_segment_reach(segments).first().visitors == 3
