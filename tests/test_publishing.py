"""Publishing jobs against their SQL statements, values compared as parsed
JSON; and a send through the Parquet topic stand-in."""

import json
import os

import pytest

from audiflux.operators.membership import decode_messages
from audiflux.plans import publishing, sql_statement
from audiflux.sinks.messages import message_publish
from tests.helpers import assert_same_rows, duck, norm, rows_of


def _parsed(rows):
    return [(k, norm(json.loads(v)) if v is not None else None) for k, v in rows]


@pytest.mark.parametrize("name", ["publish_records", "publish_visitor_segments"])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_messages_match_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    df = getattr(publishing, name)(spark, tables)
    cols, expected = duck(sql_statement(name), tables)
    assert df.columns == cols == ["key", "value"]
    assert_same_rows(_parsed(rows_of(df)), _parsed(expected), name)


def test_null_fields_are_written(spark, data_dir):
    df = publishing.publish_records(spark, os.path.join(data_dir, "odd"))
    values = [json.loads(r.value) for r in df.collect()]
    assert all(set(v) == {"id", "body"} and set(v["body"]) == {"header", "footers"} for v in values)
    assert any(v["id"] is None for v in values)


def test_send_through_topic_folder(spark, data_dir, tmp_dir):
    df = publishing.publish_records(spark, os.path.join(data_dir, "odd"))
    message_publish(df, None, "audience.records", fmt="parquet", path=tmp_dir)
    back = decode_messages(spark.read.parquet(tmp_dir))
    assert_same_rows(rows_of(back), rows_of(df), "sent")
