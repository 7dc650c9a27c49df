"""Commands of the launcher that end by themselves, on the small dirty tables."""

import hmac
import os

from audiflux import jobs
from audiflux.plans import publishing, segment_files, topics
from audiflux.sinks.objects import list_objects
from audiflux.sinks.tables import read_current
from tests.helpers import assert_same_rows, rows_of


def test_invert_segments(spark, tmp_dir):
    folder, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    spark.createDataFrame([("a", ["x", "y"]), ("b", ["x"])], "id STRING, visitorIds ARRAY<STRING>").write.json(folder)
    jobs.main(["invert-segments", "--input", folder, "--output", out])
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["x,a;b", "y,a"]


def test_rebuild_visitors(spark, odd_dir, tmp_dir):
    out, bad = os.path.join(tmp_dir, "visitors"), os.path.join(tmp_dir, "bad")
    jobs.main(["rebuild-visitors", "--tables", odd_dir, "--output", out, "--quarantine", bad])
    assert_same_rows(rows_of(read_current(spark, out)), rows_of(segment_files.rebuild_visitors_from_exports(spark, odd_dir)))


def test_publish_records(spark, odd_dir, tmp_dir):
    sent = os.path.join(tmp_dir, "sent")
    jobs.main(["publish-records", "--tables", odd_dir, "--topic", "t", "--format", "parquet", "--path", sent])
    got = spark.read.parquet(sent).selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
    assert_same_rows(rows_of(got), rows_of(publishing.publish_records(spark, odd_dir)))


def test_redrive_retry_messages(spark, odd_dir, tmp_dir):
    sent = os.path.join(tmp_dir, "sent")
    jobs.main(["redrive-retry-messages", "--tables", odd_dir, "--format", "parquet", "--path", sent])
    assert_same_rows(rows_of(spark.read.parquet(sent).select("key", "value")), rows_of(topics.redrive_retry_messages(spark, odd_dir)))


def test_segment_files_to_objects_and_partner(spark, tmp_dir):
    folder, base, out, secret = (os.path.join(tmp_dir, name) for name in ("in", "objects", "out", "secret"))
    spark.createDataFrame([("a", ["x", "y"]), ("b", ["x"])], "id STRING, visitorIds ARRAY<STRING>").write.json(folder)
    jobs.main(["sync-segment-objects", "--input", folder, "--base", base])
    assert {r.object_key for r in list_objects(spark, base).collect()} == {"segments/a.json", "segments/b.json"}
    with open(secret, "w") as f:
        f.write("made-up secret\n")
    jobs.main(["export-partner-audiences", "--input", folder, "--output", out, "--secret-file", secret, "--smallest", "2"])
    names = [hmac.new(b"made-up secret", v, "sha256").hexdigest() for v in (b"x", b"y")]
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(f"a,{name}" for name in names)
