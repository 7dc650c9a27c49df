"""Physical plan shape: shuffles where they are needed and nowhere else,
pruned scans, and no Python evaluated per row on the hot paths."""

import os

from audiflux.operators.membership import decode_messages
from audiflux.plans import audience
from audiflux.plans.invert import invert_segments_frame


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_inversion_has_one_shuffle(spark, data_dir, tmp_dir):
    segs = spark.read.parquet(os.path.join(data_dir, "odd", "segment_lists.parquet")).select("id", "visitorIds")
    segs.write.json(os.path.join(tmp_dir, "in"))
    plan = _plan(invert_segments_frame(spark, os.path.join(tmp_dir, "in")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan


def test_decode_has_no_shuffle(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "topic_messages.parquet"))
    plan = _plan(decode_messages(raw))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(audience.segment_sizes(spark, os.path.join(data_dir, "odd")))
    assert "ReadSchema: struct<id:string,visitorIds:array<string>>" in plan
