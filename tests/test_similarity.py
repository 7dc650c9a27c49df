"""MinHash LSH pair finders against exact Jaccard computed by DuckDB."""

import os

import pytest

from audiflux.plans import pairs
from tests.helpers import duck

SETS = """
WITH s AS (SELECT DISTINCT {item} AS item, {elem} AS elem
           FROM (SELECT l.id AS seg, unnest(l.visitorIds) AS v FROM segment_lists l)
           WHERE seg IS NOT NULL AND v IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM s GROUP BY item HAVING count(*) >= {min_size}),
p AS (SELECT a.item AS a, b.item AS b, count(*) AS shared FROM s a JOIN s b ON a.elem = b.elem AND a.item < b.item
      WHERE a.item IN (SELECT item FROM n) AND b.item IN (SELECT item FROM n) GROUP BY 1, 2)
SELECT p.a, p.b, p.shared / (na.n + nb.n - p.shared) FROM p JOIN n na ON na.item = p.a JOIN n nb ON nb.item = p.b
"""


def _check(got, exact_rows, hi, lo):
    exact = {(a, b): j for a, b, j in exact_rows}
    must = [p for p, j in exact.items() if j >= hi]
    assert sum(p in got for p in must) >= 0.95 * len(must)
    for p, j in got.items():
        assert exact.get(p, 0.0) >= lo
        assert abs(j - exact[p]) <= 0.1


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_similar_segments(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {(r.seg_a, r.seg_b): r.jaccard for r in pairs.similar_segments_approx(spark, tables).collect()}
    exact = duck(SETS.format(item="seg", elem="v", min_size=5), tables)[1]
    _check(got, exact, 0.7, 0.3)


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_similar_visitors(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {(r.visitor_a, r.visitor_b): r.jaccard for r in pairs.similar_visitors_approx(spark, tables).collect()}
    exact = duck(SETS.format(item="v", elem="seg", min_size=3), tables)[1]
    _check(got, exact, 0.9, 0.5)
