"""Tables that several queries land into, late rows in the very next batch,
and objects with awkward names."""

import os
import time

from pyspark.sql import functions as F

from audiflux.operators.objects import message_objects
from audiflux.sinks.objects import list_objects, object_sink
from audiflux.streaming.common import latest_per_key, read_batches
from audiflux.streaming.daily import daily_visitor_updates, invert_segments_daily


def _write(folder, name, lines, age):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines))
    os.utime(path, (time.time() - age,) * 2)


def _event(segment, day, visitor="v"):
    return f'{{"id": "{segment}", "visitorIds": ["{visitor}"], "timestamp": "2025-03-{day:02d}T12:00:00Z"}}'


def test_late_row_in_the_next_batch_is_dropped(spark, tmp_dir):
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting, None)
    for n, line in enumerate([_event("a", 4), _event("b", 6), _event("late", 4), _event("c", 9), _event("d", 11)]):
        _write(f"{tmp_dir}/in", f"{n}.json", [line], 100 - n)
    q = invert_segments_daily(spark, f"{tmp_dir}/in", "parquet", f"{tmp_dir}/out", f"{tmp_dir}/ck",
                              available_now=True, max_files_per_trigger=1)
    q.awaitTermination(300)
    rows = spark.read.parquet(f"{tmp_dir}/out").collect()
    assert sorted(r.segmentIds for r in rows) == [["a"], ["b"], ["c"]]
    assert spark.conf.get(setting, None) == before


def test_two_queries_land_into_one_table(spark, tmp_dir):
    for n, visitor in enumerate("xyx"):
        _write(f"{tmp_dir}/in{n}", "f.json", [_event(f"s{n}", 4, visitor)], 10)
        daily_visitor_updates(spark, f"{tmp_dir}/in{n}", f"{tmp_dir}/table", f"{tmp_dir}/ck{n}", available_now=True).awaitTermination(300)
    rows = read_batches(spark, f"{tmp_dir}/table")
    assert sorted((r.visitorId, r.segmentIds) for r in rows.collect()) == [("x", ["s0"]), ("x", ["s2"]), ("y", ["s1"])]
    last = latest_per_key(rows, ["visitorId"]).collect()
    assert {r.visitorId: r.segmentIds for r in last} == {"x": ["s2"], "y": ["s1"]}


def test_objects_with_awkward_names(spark, tmp_dir):
    names = ["a", "a/b", "a/b/c", "_x", ".y/z", "%5F", "%-/q", "n" * 300 + "/_m"]
    object_sink(spark.createDataFrame([(n, n) for n in names], "key string, value string"), f"{tmp_dir}/base")
    assert {r.object_key: r.body for r in list_objects(spark, f"{tmp_dir}/base").collect()} == {n: n for n in names}


def test_message_keys_cannot_leave_the_base(spark):
    raw = spark.createDataFrame([("..", "r"), (".", "r"), ("k", "r")], "k string, r string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(1).alias("offset"), F.col("k").cast("binary").alias("key"),
        F.to_json(F.struct(F.col("r").alias("id"))).cast("binary").alias("value"))
    stored, rejected = message_objects(raw)
    assert [r.key for r in stored.collect()] == ["k/r.json"]
    assert [r.reason for r in rejected.collect()] == ["dot_segment", "dot_segment"]
