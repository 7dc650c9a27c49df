"""Topic jobs: SQL statements where SQL can state them, the plain-Python
record rules otherwise."""

import os
from collections import defaultdict

import pytest

from audiflux.plans import sql_statement, topics
from tests import record_rules as R
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of

SQL_JOBS = [
    "dedupe_messages",
    "partition_offset_ranges",
    "message_size_by_key",
    "top_message_keys",
    "message_rate_anomalies",
    "compact_topic",
]
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("folder", FOLDERS)
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    df = getattr(topics, name)(spark, tables)
    assert_matches_sql(df, sql_statement(name), tables, f"{name}@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_messages(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    expected = [(R.decode(r["key"]), R.decode(r["value"])) for r in R.load(tables)]
    assert_same_rows(rows_of(topics.decode_messages(spark, tables)), expected, "decode")


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_message_records(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    expected = [p for p in map(R.parse, R.load(tables)) if p is not None]
    df = topics.parse_message_records(spark, tables)
    assert df.columns == ["topic", "partition", "offset", "timestamp", "key", "record_id", "header", "footers"]
    assert_same_rows(rows_of(df), expected, "parse")


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_messages(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    expected = [
        (r["topic"], r["partition"], r["offset"], R.reason(r)) for r in R.load(tables) if R.reason(r)
    ]
    assert_same_rows(rows_of(topics.validate_messages(spark, tables)), expected, "validate")


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_record_ids(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    by_id = defaultdict(dict)
    for p in map(R.parse, R.load(tables)):
        if p and p[5] is not None:
            by_id[p[5]][(p[0], p[1], p[2])] = p
    expected = []
    for rid, pos in by_id.items():
        if len(pos) >= 2:
            ts = [p[3] for p in pos.values()]
            keys = {p[4] for p in pos.values() if p[4] is not None}
            expected.append((rid, len(pos), len(keys), min(ts), max(ts)))
    assert_same_rows(rows_of(topics.duplicate_record_ids(spark, tables)), expected, "dup ids")


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_records(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    best = {}
    for p in map(R.parse, R.load(tables)):
        if p and p[5] is not None:
            order = (p[3], p[2], p[1], p[0])
            if p[5] not in best or order > best[p[5]][0]:
                best[p[5]] = (order, p)
    expected = [(p[5], p[4], p[6], p[7], p[3], p[0], p[1], p[2]) for _, p in best.values()]
    assert_same_rows(rows_of(topics.upsert_records(spark, tables)), expected, "upsert")


def test_merge_in_batches_equals_one_merge(spark, data_dir, tmp_dir):
    tables = os.path.join(data_dir, "odd")
    recs = topics.parse_message_records(spark, tables)
    a, b = recs.randomSplit([0.5, 0.5], seed=7)
    root = os.path.join(tmp_dir, "records")
    topics.merge_records_into(spark, root, b)
    topics.merge_records_into(spark, root, a)
    v = topics.merge_records_into(spark, root, b)
    got = rows_of(spark.read.parquet(v))
    assert_same_rows(got, rows_of(topics.upsert_records(spark, tables)), "merge")
