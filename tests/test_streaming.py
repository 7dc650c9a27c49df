"""Streaming jobs on small hand-built inputs: the watermark timeline, the
keyed archive's folder layout and restart behaviour, and exactly-once
pass-through across a stop and restart."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from audiflux.schemas import RAW_MESSAGE
from audiflux.streaming import daily, segments, topics
from audiflux.streaming.latest import read_latest

TS = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _write_json(path, rows, mtime):
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
    os.utime(path, (mtime, mtime))


def test_daily_watermark_timeline(spark, tmp_dir):
    """Six deliveries, each drained before the next: late rows for an open
    day are kept, rows for a closed day are dropped, and a day is emitted
    once its end passes the watermark (window 1 day, delay 10 seconds)."""
    steps = [
        [{"id": "s1", "visitorIds": ["v1", "v2"], "timestamp": "2024-01-01T10:00:00Z"},
         {"id": "sn", "visitorIds": ["v1"], "timestamp": None}],
        [{"id": "s2", "visitorIds": ["v1"], "timestamp": "2024-01-02T00:00:09Z"}],
        [{"id": "s3", "visitorIds": ["v1"], "timestamp": "2024-01-01T01:00:00Z"}],
        [{"id": "se", "visitorIds": [], "timestamp": "2024-01-09T00:00:00Z"}],
        [{"id": "s4", "visitorIds": ["v2"], "timestamp": "2024-01-02T00:00:10Z"}],
        [{"id": "s5", "visitorIds": ["v1"], "timestamp": "2024-01-01T23:59:59Z"}],
    ]
    watched, out, ck, upd, ck2 = (os.path.join(tmp_dir, x) for x in ("in", "out", "ck", "upd", "ck2"))
    os.makedirs(watched)
    opts = {"timestampFormat": TS}
    for i, rows in enumerate(steps):
        _write_json(os.path.join(watched, f"step-{i}.json"), rows, 1_700_000_000 + i)
        daily.invert_segments_daily(spark, watched, sink="parquet", path=out, checkpoint=ck,
                                    available_now=True, reader_options=opts).awaitTermination()
        daily.daily_visitor_updates(spark, watched, upd, ck2, available_now=True,
                                    reader_options=opts).awaitTermination()
    got = sorted((r.visitorId, r.window_start.date().isoformat(), tuple(r.segmentIds))
                 for r in spark.read.parquet(out).collect())
    assert got == [("v1", "2024-01-01", ("s1", "s3")), ("v2", "2024-01-01", ("s1",))]
    last = read_latest(spark, upd, ["visitorId", "window_start"]).collect()
    got_upd = sorted((r.visitorId, r.window_start.date().isoformat(), tuple(r.segmentIds)) for r in last)
    assert got_upd == [("v1", "2024-01-01", ("s1", "s3")), ("v1", "2024-01-02", ("s2",)),
                       ("v2", "2024-01-01", ("s1",)), ("v2", "2024-01-02", ("s4",))]


def _topic_file(path, rows):
    # Made-up keyed messages for the test.
    cols = list(zip(*rows))
    n = len(rows)
    table = pa.table({
        "key": pa.array(cols[0], pa.binary()), "value": pa.array(cols[1], pa.binary()),
        "topic": ["t"] * n, "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(n), pa.int64()),
        "timestamp": pa.array([dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    assert [f.name for f in table.schema] == RAW_MESSAGE.fieldNames()
    pq.write_table(table, path)


def test_keyed_archive_layout_and_restart(spark, tmp_dir):
    rows = [(b"account_0", b'{"id":"u1"}'), (b"account_0", b'{"id":"u1"}'), (b"account_1", None),
            (None, b"x"), (b"", b"y"), (b"a/b=c", b"z"), (b"007", b"\xff")]
    src, out, ck = (os.path.join(tmp_dir, x) for x in ("topic", "archive", "ck"))
    os.makedirs(src)
    _topic_file(os.path.join(src, "part-0.parquet"), rows)
    run = lambda: topics.archive_messages(spark, None, ["t"], out, ck, fmt="parquet", source_path=src,
                                          starting_offsets="earliest", available_now=True).awaitTermination()
    run()
    run()
    back = sorted(topics.read_archive(spark, out).collect(), key=lambda r: (str(r.key), str(r.value)))
    assert [(r.key, r.value) for r in back] == sorted(
        [("account_0", '{"id":"u1"}'), ("account_0", '{"id":"u1"}'), ("account_1", None), (None, "x"),
         (None, "y"), ("a/b=c", "z"), ("007", "\ufffd")], key=lambda r: (str(r[0]), str(r[1])))
    folders = {d for d in os.listdir(out) if d.startswith("key=")}
    assert {"key=account_0", "key=account_1", "key=__HIVE_DEFAULT_PARTITION__", "key=a%2Fb%3Dc", "key=007"} == folders

    counts = os.path.join(tmp_dir, "counts")
    topics.count_by_key(spark, None, ["t"], counts, os.path.join(tmp_dir, "ck2"), fmt="parquet", source_path=src,
                        starting_offsets="earliest", available_now=True).awaitTermination()
    got = {r.key: r["count"] for r in read_latest(spark, counts, ["key"]).collect()}
    assert got == {"account_0": 2, "account_1": 1, None: 1, "": 1, "a/b=c": 1, "007": 1}


def test_stream_segments_exactly_once_across_restart(spark, tmp_dir):
    watched, out, ck = (os.path.join(tmp_dir, x) for x in ("in", "out", "ck"))
    os.makedirs(watched)
    first = [{"id": "s1", "visitorIds": ["a", None, "a"]}, {"id": None, "visitorIds": []}]
    second = [{"id": "s2"}, {"id": "s1", "visitorIds": ["a", None, "a"]}]
    _write_json(os.path.join(watched, "a.json"), first, 1_700_000_000)
    segments.stream_segments(spark, watched, ck, sink="parquet", path=out, available_now=True).awaitTermination()
    _write_json(os.path.join(watched, "b.json"), second, 1_700_000_100)
    segments.stream_segments(spark, watched, ck, sink="parquet", path=out, available_now=True).awaitTermination()
    got = sorted((r.id or "", tuple(r.visitorIds) if r.visitorIds is not None else None)
                 for r in spark.read.parquet(out).collect())
    assert got == sorted([("s1", ("a", None, "a")), ("", ()), ("s2", None), ("s1", ("a", None, "a"))],
                         key=lambda r: (r[0], str(r[1])))


def test_first_arrival_of_a_snapshot_is_kept(spark, tmp_dir):
    """Copies in one micro-batch keep the earliest arrival; later ones add nothing."""
    watched, out, ck = (os.path.join(tmp_dir, x) for x in ("in", "out", "ck"))
    os.makedirs(watched)

    def copy(day, visitors=("v", None)):
        return {"id": "s", "visitorIds": visitors and list(visitors), "timestamp": "2024-03-01T00:00:00Z",
                "arrived_at": f"2024-03-{day:02d}T00:00:00Z"}

    for step, rows in enumerate([[copy(5), copy(4), copy(6, None), copy(7, ())], [copy(3), copy(8, ("w",))]]):
        _write_json(os.path.join(watched, f"{step}.json"), rows, 1_700_000_000 + step)
        segments.dedupe_segment_events(spark, watched, out, ck, available_now=True,
                                       reader_options={"timestampFormat": TS}).awaitTermination()
    got = {(None if r.visitorIds is None else tuple(r.visitorIds), r.arrived_at.day)
           for r in spark.read.parquet(out).collect()}
    assert got == {(("v", None), 4), (None, 6), ((), 7), (("w",), 8)}


def test_late_rows_are_judged_by_all_batches_before(spark, tmp_dir):
    watched, late, ck = (os.path.join(tmp_dir, x) for x in ("in", "late", "ck"))
    os.makedirs(watched)
    for step, day in enumerate([1, 5, 2, 3]):
        row = {"id": f"s{step}", "visitorIds": ["v"], "timestamp": f"2024-01-{day:02d}T10:00:00Z"}
        _write_json(os.path.join(watched, f"{step}.json"), [row], 1_700_000_000 + step)
    for run in range(2):  # a second query with its own checkpoint adds its rows
        daily.late_segment_events(spark, watched, late, ck + str(run), available_now=True, max_files_per_trigger=1,
                                  reader_options={"timestampFormat": TS}).awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{late}/rows").collect()) == ["s2", "s2", "s3", "s3"]


def test_trigger_interval(spark, tmp_dir):
    watched, out, ck = (os.path.join(tmp_dir, x) for x in ("in", "out", "ck"))
    os.makedirs(watched)
    query = segments.stream_segments(spark, watched, ck, "parquet", out, trigger_seconds=0.5)
    try:
        for step in range(2):
            _write_json(os.path.join(watched, f"{step}.json"), [{"id": f"s{step}", "visitorIds": []}], 1_700_000_000 + step)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == ["s0", "s1"]


def test_archived_keys_get_one_file_for_each_micro_batch(spark, tmp_dir):
    watched, out, ck = (os.path.join(tmp_dir, x) for x in ("in", "out", "ck"))
    rows = spark.range(800).selectExpr(
        "CAST(CONCAT('key-', id % 5) AS BINARY) AS key", "CAST(id AS STRING) AS value", "'t' AS topic", "id AS offset")
    rows.withColumn("value", rows["value"].cast("binary")).repartition(16).write.parquet(watched)
    topics.archive_messages(spark, None, "t", out, ck, fmt="parquet", source_path=watched, available_now=True).awaitTermination()
    archive = topics.read_archive(spark, out)
    assert sorted(int(r.value) for r in archive.collect()) == list(range(800))
    assert len(archive.inputFiles()) == 5


def test_large_micro_batches_split_only_busy_keys(spark, tmp_dir):
    watched, out, ck = (os.path.join(tmp_dir, x) for x in ("topic", "archive", "ck"))
    rows = spark.range(4000).selectExpr("CAST(concat('k', id % 80) AS BINARY) AS key", "CAST(repeat(sha2(CAST(id AS STRING), 256), 4) AS BINARY) AS value",
                                        "'t' AS topic", "0 AS partition", "id AS offset", "now() AS timestamp", "0 AS timestampType")
    rows.repartition(8).write.parquet(watched)
    small = spark.newSession()
    small.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "40k")  # the batch is many times larger
    topics.archive_messages(small, None, "t", out, ck, fmt="parquet", source_path=watched, available_now=True).awaitTermination()
    archive = topics.read_archive(spark, out)
    assert archive.count() == 4000
    assert len(archive.inputFiles()) == 80


def test_archive_makes_one_file_for_each_key(spark, tmp_dir):
    """Making files takes most of the time, so nothing is written beside them."""
    src, out, ck = (os.path.join(tmp_dir, x) for x in ("topic", "archive", "ck"))
    os.makedirs(src)
    _topic_file(os.path.join(src, "part-0.parquet"), [(b"a", b"1"), (b"b", b"2"), (b"a", b"3")])
    topics.archive_messages(spark, None, ["t"], out, ck, fmt="parquet", source_path=src, available_now=True).awaitTermination()
    assert [len(os.listdir(os.path.join(out, f"key={k}"))) for k in "ab"] == [1, 1]
    assert sorted(map(tuple, topics.read_archive(spark, out).collect())) == [("a", "1"), ("a", "3"), ("b", "2")]
    assert spark.conf.get("fs.file.impl", None) is None


def test_daily_updates_sort_visitors_and_resume_hashed_state(spark, tmp_dir, monkeypatch):
    watched, updates, time = f"{tmp_dir}/in", f"{tmp_dir}/updates", "2024-01-01T10:00:00.000Z"
    many = [f"v{n}" for n in range(300)]
    os.makedirs(watched)

    def run(number, rows):
        _write_json(f"{watched}/{number}.json", [{"id": i, "visitorIds": vs, "timestamp": time} for i, vs in rows], 1_700_000_000 + number)
        q = daily.daily_visitor_updates(spark, watched, updates, f"{tmp_dir}/ck", available_now=True)
        assert q.awaitTermination(120) and not q.exception()
        return q._jsq.explainInternal(False)

    with monkeypatch.context() as hashed:
        hashed.setattr(daily, "SORTED_GROUPS", {})
        assert "ObjectHashAggregate" in run(1, [("b", many), (None, ["v1"]), ("b", [None, "v2"])])
    plan = run(2, [("a", [*many, "v3"]), ("c", []), ("c", None), ("a", [None])])
    assert "SortAggregate" in plan and "ObjectHashAggregate" not in plan
    got = {r.visitorId: r.segmentIds for r in read_latest(spark, updates, daily.DAY_KEYS).collect()}
    assert got == {v: ["a", "b"] for v in many} | {"v2": ["a", "b", "b"], "v3": ["a", "a", "b"], None: ["a", "b"]}
