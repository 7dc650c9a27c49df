"""Exactly one JSON object per line or value, at any size."""

import pytest
from pyspark.sql import functions as F

from audiflux.operators.messages import failing, parse_records
from audiflux.operators.segment_files import validate_lines, with_checks
from audiflux.sources.json_files import parse_lines

GOOD = '{"id": "s", "visitorIds": ["a", "b"]}'
# made up: text that only a lenient parser accepts, and objects with something behind or before them
BAD = ["{'id': 's', 'visitorIds': ['a']}", '{"id": "s", "visitorIds": ["a"], "n": NaN}', '{"id": "s", "visitorIds": ["a"], "n": -Infinity}', GOOD + GOOD, GOOD + ",", GOOD + "] x}", GOOD + ',{"id": "t"}', GOOD + "]", "[" + GOOD + "]", '"x"', "7", GOOD + " {}", GOOD[:-1], ',' + GOOD]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_segment_lines(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = spark.createDataFrame([("p", n, t) for n, t in enumerate([GOOD, f" {GOOD}\t", *BAD])], "path string, line_no long, line string")
        assert {r.line_no: r.reason for r in validate_lines(lines).collect()} == {n + 2: "malformed" for n in range(len(BAD))}
        parsed = {r.line_no: (r.id, r.visitorIds) for r in parse_lines(lines).collect()}
        assert parsed == {n: ("s", ["a", "b"]) if n < 2 else (None, None) for n in range(len(BAD) + 2)}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_message_values(spark):
    good = '{"id": "r", "body": {"header": "h", "footers": ["f"]}}'
    values = [good, good + good, good + ",", good + "] x}", good + ',"end"', "[]", "{'id': 'r'}", '{"id": "r", "n": NaN}']
    raw = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "offset long, v string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"),
        F.lit("k").cast("binary").alias("key"), F.col("v").cast("binary").alias("value"))
    assert [(r.offset, r.record_id, r.footers) for r in parse_records(raw).collect()] == [(0, "r", ["f"])]
    assert {(r.offset, r.reason) for r in failing(raw).collect()} == {(n, "not_json") for n in range(1, len(values))}


def test_line_over_128_mib(spark):
    ids = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(140)), lambda i: F.repeat(F.lit("v"), F.lit(1_000_000))), '","')
    line = F.concat(F.lit('{"id":"s","visitorIds":["'), ids, F.lit('"]}'))
    lines = spark.range(1).select(F.explode(F.array(line)).alias("line"))
    got = with_checks(lines).select(F.length("line"), "reason", "id", F.size("visitorIds")).first()
    assert got[0] > 128 << 20 and got[1:] == (None, "s", 140)
