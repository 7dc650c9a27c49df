"""Fields of raw JSON texts against a recursive walk, and odd texts."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from audiflux.operators.payload_fields import payload_fields
from audiflux.plans.topics import discover_payload_fields
from tests.helpers import assert_same_rows, rows_of
from tests.test_segment_files import _strict


def _type(v):
    return {"str": "string", "int": "number", "float": "number", "bool": "boolean", "NoneType": "null", "dict": "object", "list": "array"}[type(v).__name__]


def _walk(v, path):
    if path:
        yield path, _type(v)
    for name, x in v.items() if isinstance(v, dict) else ():
        yield from _walk(x, f"{path}.{name}" if path else name)
    for x in v if isinstance(v, list) else ():
        yield from _walk(x, path + "[]")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_against_a_recursive_walk(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    texts, occurrences = Counter(), Counter()
    for source, column in [("topic_messages", "value"), ("segment_lines", "line")]:
        for value in pq.read_table(os.path.join(tables, f"{source}.parquet"))[column].to_pylist():
            try:
                text = value.decode() if isinstance(value, bytes) else value or ""
            except UnicodeDecodeError:
                continue
            found = Counter((source, *f) for f in _walk(_strict(text.removeprefix("\ufeff")) or {}, ""))
            occurrences += found
            texts.update(found.keys())
    assert len({source for source, _, _ in texts}) == 2
    assert_same_rows(rows_of(discover_payload_fields(spark, tables)), [(*k, n, occurrences[k]) for k, n in texts.items()])


def test_odd_texts(spark):
    good = ['{"a.b": {"[%]": [1, 2.5, [true, null]]}}', '\ufeff {"a": "x", "a": 1} \n', json.dumps({"n": "N"}).replace('"n"', '"\\u006e"'), '{"n": 1' + "0" * 5000 + "}"]
    bad = ["", "[]", "1", "{} {}", "{'a': 1}", '{"a": NaN}', '{"a": 1,}', "\ufeff\ufeff{}", '{"a":' + "[" * 100_000 + "]" * 100_000 + "}"]
    rows = [("t", t.encode()) for t in good + bad] + [("t", None), ("t", b'{"a": "\xff"}')]
    got = payload_fields(spark.createDataFrame(rows, "source STRING, value BINARY"))
    assert_same_rows(rows_of(got), [
        ("t", "a%2Eb", "object", 1, 1), ("t", "a%2Eb.%5B%25%5D", "array", 1, 1), ("t", "a%2Eb.%5B%25%5D[]", "number", 1, 2),
        ("t", "a%2Eb.%5B%25%5D[]", "array", 1, 1), ("t", "a%2Eb.%5B%25%5D[][]", "boolean", 1, 1), ("t", "a%2Eb.%5B%25%5D[][]", "null", 1, 1),
        ("t", "a", "number", 1, 1), ("t", "n", "string", 1, 1), ("t", "n", "number", 1, 1)])
