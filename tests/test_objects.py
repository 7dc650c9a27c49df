"""Object-store jobs: stored objects listed back and compared with SQL or
plain-Python rules; the local name layout round-trips any name."""

import json
import os
from collections import defaultdict
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audiflux.operators.objects import message_objects, segment_object_parts
from audiflux.plans import objects, sql_statement
from audiflux.schemas import SEGMENT
from audiflux.sinks.objects import list_objects, local_name, object_name, object_sink
from audiflux.sinks.tables import read_current
from tests import record_rules as R
from tests.helpers import assert_matches_sql, assert_same_rows, duck, norm, rows_of

FOLDERS = ["odd", "sf0.01"]


def _pe(s):
    return quote(s.encode("utf-8"), safe="-_.~")


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_objects(spark, data_dir, folder, tmp_dir):
    tables = os.path.join(data_dir, folder)
    df = objects.store_objects(spark, tables, f"{tmp_dir}/objects", f"{tmp_dir}/quarantine")
    assert_matches_sql(df, sql_statement("store_objects"), tables, "store_objects")
    again = objects.store_objects(spark, tables, f"{tmp_dir}/objects", f"{tmp_dir}/quarantine")
    assert_same_rows(rows_of(again), rows_of(df), "rerun")
    q = read_current(spark, f"{tmp_dir}/quarantine")
    total = spark.read.parquet(os.path.join(tables, "object_puts.parquet")).count()
    stored_rows = duck(
        "SELECT count(*) FROM object_puts o JOIN (" + sql_statement("store_objects") + ") s "
        "ON o.object_key = s.object_key AND o.body IS NOT NULL", tables)[1][0][0]
    assert q.count() + stored_rows == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_segment_objects(spark, data_dir, folder, tmp_dir):
    tables = os.path.join(data_dir, folder)
    exact = duck("SELECT s, coalesce(list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)), []::VARCHAR[]) "
                 "FROM (SELECT l.id AS s, unnest(l.visitorIds) AS v FROM segment_lists l WHERE l.id IS NOT NULL "
                 "UNION ALL SELECT id, NULL FROM segment_lists WHERE id IS NOT NULL) GROUP BY s", tables)[1]
    expected = [(f"segments/{_pe(s)}.json", norm({"id": s, "visitorIds": vs})) for s, vs in exact]
    got = [(k, norm(json.loads(b))) for k, b in rows_of(objects.store_segment_objects(spark, tables, f"{tmp_dir}/o"))]
    assert_same_rows(got, expected, "segment objects")


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_message_objects(spark, data_dir, folder, tmp_dir):
    tables = os.path.join(data_dir, folder)
    bodies = defaultdict(set)
    for r in R.load(tables):
        if not r["key"] or r["value"] is None:
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        o = R.one_object(text)
        if o is None or not isinstance(o.get("id"), str) or o["id"] == "":
            continue
        bodies[f"{_pe(R.decode(r['key']))}/{_pe(o['id'])}.json"].add(text)
    expected = [(k, next(iter(b))) for k, b in bodies.items() if len(b) == 1]
    got = objects.store_message_objects(spark, tables, f"{tmp_dir}/o", f"{tmp_dir}/q")
    assert_same_rows(rows_of(got), expected, "message objects")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=400).filter(lambda s: "/" not in s), min_size=1, max_size=4))
def test_local_layout_round_trips(parts):
    key = "/".join(parts)
    local = local_name(key)
    assert all(len(c.encode("utf-8")) <= 255 for c in local.split("/"))
    assert object_name(local) == key


def test_large_segments_are_written_in_parts(spark, tmp_dir):
    rows = [("big", [f"v{n:03d}" for n in range(99, -1, -1)] + ["v007", None]), ("big", ["v100", 'q"[x]']), ("e", []), ("n", None),
            ("[odd]", ["[", "]"]), (None, ["z"])]
    parts = segment_object_parts(spark.createDataFrame(rows, SEGMENT), part_size=7)
    lists = parts.where("part >= 0 AND value <> ']}'").selectExpr("size(from_json('[' || ltrim(',', value) || ']', 'array<string>')) AS n")
    assert lists.agg({"n": "max"}).first()[0] <= 7
    object_sink(parts, f"{tmp_dir}/o", part_col="part")
    got = {k: json.loads(b) for k, _, b in rows_of(list_objects(spark, f"{tmp_dir}/o"))}
    big = sorted([f"v{n:03d}" for n in range(101)] + ['q"[x]'])
    want = {"big": big, "e": [], "n": [], "[odd]": ["[", "]"]}
    assert got == {f"segments/{_pe(i)}.json": {"id": i, "visitorIds": vs} for i, vs in want.items()}


def test_removed_objects_are_not_listed(spark, tmp_dir):
    object_sink(spark.createDataFrame([("_x", "1"), (".y", "2"), ("z", "3")], "key STRING, value STRING"), f"{tmp_dir}/o")
    os.remove(f"{tmp_dir}/o/z")
    object_sink(spark.createDataFrame([("_x", "4")], "key STRING, value STRING"), f"{tmp_dir}/o")
    assert sorted(rows_of(list_objects(spark, f"{tmp_dir}/o"))) == [(".y", 1, "2"), ("_x", 1, "4")]


def test_sync_writes_only_what_changed(spark, tmp_dir):
    base = f"{tmp_dir}/o"
    old = spark.createDataFrame([("same", ["b", "a"]), ("_more", ["a"]), ("less", ["a", "b"]), ("gone", ["a"]), ("empty", []),
                                 ("torn", []), (".gone", None)], SEGMENT)
    assert {r.status for r in objects.sync_segment_objects(spark, old, base).collect()} == {"new"}
    with open(f"{base}/segments%-/torn.json", "w") as half_written:
        half_written.write('{"id":"to')
    times = {name: os.stat(f"{base}/segments%-/{name}.json").st_mtime_ns for name in ("same", "gone", "empty", "less")}
    export = spark.createDataFrame([("same", ["a", "b", "a"]), ("same", None), ("_more", ["a", "b", None]), ("less", ["a"]), ("empty", None),
                                    ("torn", []), ("fresh", ["c"]), ("Same", []), (None, ["a"])], SEGMENT)
    want = {"same": ("same", ["a", "b"]), "_more": ("changed", ["a", "b"]), "less": ("changed", ["a"]), "gone": ("kept", ["a"]),
            "empty": ("same", []), "torn": ("changed", []), ".gone": ("kept", []), "fresh": ("new", ["c"]), "Same": ("new", [])}

    def synced():
        return {r.object_key: (r.status, r.visitorIds) for r in objects.sync_segment_objects(spark, export, base).collect()}

    assert synced() == {f"segments/{i}.json": w for i, w in want.items()}
    assert [n for n, t in times.items() if os.stat(f"{base}/segments%-/{n}.json").st_mtime_ns != t] == ["less"]
    assert synced() == {f"segments/{i}.json": ("kept" if w[0] == "kept" else "same", w[1]) for i, w in want.items()}


def test_messages_are_parsed_once_for_their_objects(spark):
    rows = [("t", 0, n, b"k/*", b'{"id":"a b"}', "x") for n in range(2)]
    raw = spark.createDataFrame(rows, "topic STRING, partition INT, offset LONG, key BINARY, value BINARY, other STRING")
    stored, rejected = message_objects(raw)
    assert stored._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert rows_of(stored) == [("k%2F%2A/a%20b.json", '{"id":"a b"}')]
    assert rejected.count() == 0


def test_many_objects_are_listed_whole(spark, tmp_dir):
    rows = [(f"n{n}", "x" * (700_000 if n % 500 == 0 else 1)) for n in range(2100)]
    object_sink(spark.createDataFrame(rows, "key STRING, value STRING").coalesce(1), f"{tmp_dir}/o")
    assert sorted(rows_of(list_objects(spark, f"{tmp_dir}/o"))) == sorted((k, len(v), v) for k, v in rows)
