"""Published membership changes: order of arrival, stale and re-sent
snapshots, large segments in parts, and restarts."""

import json
import os
import time
from datetime import datetime

import pytest

from audiflux import jobs
from audiflux.schemas import RAW_MESSAGE
from audiflux.streaming.changes import messages_to_changes, stream_membership_changes


def _arrive(folder, minute, *snapshots):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{minute:04d}.json"
    with open(path, "w") as f:
        for segment, visitors, event in snapshots:
            f.write(json.dumps({"id": segment, "visitorIds": visitors, "arrived_at": f"2025-03-04T12:{minute:02d}:00Z",
                                "timestamp": event and f"2025-03-04T{event}Z"}) + "\n")
    os.utime(path, (time.time() - 1000 + minute,) * 2)


def _published(spark, folder):
    rows = messages_to_changes(spark.read.schema(RAW_MESSAGE).parquet(folder)).collect()
    return sorted((r.id, r.timestamp.strftime("%H:%M"), r.change, r.visitorId) for r in rows)


@pytest.mark.parametrize("parts", [1, 3])
def test_changes_across_a_restart(spark, tmp_dir, parts):
    watched, topic = f"{tmp_dir}/in", f"{tmp_dir}/topic"

    def run():
        stream_membership_changes(spark, watched, None, "t", f"{tmp_dir}/ck", parts, available_now=True, fmt="parquet",
                                  path=topic, max_files_per_trigger=2).awaitTermination(300)

    _arrive(watched, 1, ("s", ["a", "b", None, "a"], "10:00:00"), ("s", ["c"], "10:00:00"), (None, ["x"], "10:00:00"), ("s", ["x"], None))
    _arrive(watched, 2, ("s", ["a", "b"], "09:00:00"), ("u", None, "10:00:00"))
    _arrive(watched, 3, ("s", ["b", "d"], "11:00:00"))
    run()
    first = [("s", "10:00", "entered", v) for v in "abc"] + [("s", "11:00", "entered", "d")] + [("s", "11:00", "left", v) for v in "ac"]
    assert _published(spark, topic) == first
    _arrive(watched, 4, ("s", ["b", "d"], "11:00:00"), ("s", [], "12:00:00"), ("s", ["a"], "13:00:00"), ("u", ["z"], "10:30:00"))
    run()
    later = [("s", "12:00", "left", "b"), ("s", "12:00", "left", "d"), ("s", "13:00", "entered", "a"), ("u", "10:30", "entered", "z")]
    assert _published(spark, topic) == sorted(first + later)


def test_launcher_publishes_keyed_messages(spark, tmp_dir):
    _arrive(f"{tmp_dir}/in", 1, ("s", ["ä"], "10:00:00.123456"))
    jobs.main(["stream-membership-changes", "--input", f"{tmp_dir}/in", "--topic", "t", "--checkpoint", f"{tmp_dir}/ck",
               "--format", "parquet", "--path", f"{tmp_dir}/topic", "--once"])
    sent = spark.read.schema(RAW_MESSAGE).parquet(f"{tmp_dir}/topic")
    assert [(bytes(r.key).decode(), r.topic) for r in sent.collect()] == [("ä", "t")]
    assert messages_to_changes(sent).first().timestamp == datetime(2025, 3, 4, 10, 0, 0, 123456)


def test_segments_share_states(spark, tmp_dir):
    watched, states = f"{tmp_dir}/in", []
    for minute in (1, 2):
        _arrive(watched, minute, *[(f"s{n}", [f"v{n}", f"m{minute}"], f"1{minute}:00:00") for n in range(200)])
        query = stream_membership_changes(spark, watched, None, "t", f"{tmp_dir}/ck", 2, available_now=True, fmt="parquet",
                                          path=f"{tmp_dir}/topic", buckets=5)
        query.awaitTermination(300)
        states += [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]]
    assert max(states) == 10  # Python is called once for each
    want = [(f"s{n}", *change) for n in range(200) for change in (
        ("11:00", "entered", "m1"), ("11:00", "entered", f"v{n}"), ("12:00", "entered", "m2"), ("12:00", "left", "m1"))]
    assert _published(spark, f"{tmp_dir}/topic") == sorted(want)
