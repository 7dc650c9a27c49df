"""Properties of the inversion operators on generated small tables, and the
console sink's output."""

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audiflux.operators.aggregate import invert, invert_distinct, segments_from_visitors
from audiflux.schemas import SEGMENT
from audiflux.streaming.segments import stream_segments

ids = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "A", "", "s;1"]))
lists = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["v1", "v2", "V1", " v1", ""])), max_size=5))
tables = st.lists(st.tuples(ids, lists), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables)
def test_inverting_twice_keeps_pairs(spark, rows):
    segs = spark.createDataFrame(rows, SEGMENT)
    pairs = Counter((s, v) for s, vs in rows if vs for v in vs if s is not None and v is not None)
    visitors = invert(segs, sep=None).select("visitorId", "segmentIds").withColumnRenamed("visitorId", "id")
    back = segments_from_visitors(visitors.withColumnRenamed("segmentIds", "segmentIds"))
    got = Counter((r.id, v) for r in back.collect() for v in r.visitorIds)
    assert got == pairs


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    segs = spark.read.parquet(os.path.join(data_dir, "odd", "segment_lists.parquet")).select("id", "visitorIds")
    one = sorted((tuple(r) for r in invert(segs.repartition(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in invert(segs.repartition(7)).collect()), key=repr)
    assert one == many
    d1 = sorted(((r.visitorId, tuple(r.segmentIds)) for r in invert_distinct(segs.repartition(1)).collect()), key=repr)
    d7 = sorted(((r.visitorId, tuple(r.segmentIds)) for r in invert_distinct(segs.repartition(7)).collect()), key=repr)
    assert d1 == d7


def test_console_sink_runs_each_batch(spark, tmp_dir):
    watched = os.path.join(tmp_dir, "in")
    os.makedirs(watched)
    with open(os.path.join(watched, "a.json"), "w") as f:
        f.write('{"id":"console-check","visitorIds":["v1"]}\n')
    q = stream_segments(spark, watched, os.path.join(tmp_dir, "ck"), sink="console", available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) == 1
