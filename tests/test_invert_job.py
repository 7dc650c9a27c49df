"""The batch inversion job end to end on a small file of deliberately dirty
export lines (made up for the test): missing and empty lists, null
elements, numbers, extra fields, a scalar list, a malformed line, quotes,
separators and padding."""

import os

import pytest

from audiflux.operators.aggregate import merge_memberships
from audiflux.plans.invert import invert_segments_job, read_visitor_csv
from tests.helpers import assert_same_rows, rows_of

LINES = [
    '{"id":"s1","visitorIds":["v1","v2"]}',
    '{"id":"s2","visitorIds":["v2","v3","v3"]}',
    '{"id":"s3","visitorIds":[]}',
    '{"id":"s4"}',
    '{"id":"s5","visitorIds":[null,"v1"]}',
    '{"visitorIds":["v4"]}',
    '{"id":7,"visitorIds":[8],"extra":true}',
    '{"id":"a;b,c","visitorIds":["v5"]}',
    '{"id":"s9","visitorIds":"v1"}',
    "not json",
    '{"id":"q\\"x","visitorIds":[" v6 ",""]}',
]


def test_invert_segments_job(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "segments.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    out = os.path.join(tmp_dir, "out")
    invert_segments_job(spark, src, out)
    expected = [
        ("v1", "s1;s5"), ("v2", "s1;s2"), ("v3", "s2;s2"), (None, "s5"), ("v4", ""),
        ("8", "7"), ("v5", "a;b,c"), (" v6 ", 'q"x'), ("", 'q"x'),
    ]
    assert_same_rows(rows_of(read_visitor_csv(spark, out)), expected, "inversion")
    with pytest.raises(Exception):
        invert_segments_job(spark, src, out)


def test_merge_is_associative(spark, data_dir):
    parts = spark.read.parquet(os.path.join(data_dir, "odd", "visitor_partials.parquet")).select("id", "segmentIds")
    a, b, c = parts.randomSplit([0.3, 0.3, 0.4], seed=11)
    staged = merge_memberships(a).unionByName(merge_memberships(b.unionByName(c)))
    assert_same_rows(rows_of(merge_memberships(staged)), rows_of(merge_memberships(parts)), "merge")
