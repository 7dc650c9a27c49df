"""What is held about a visitor, and what a partner gets to see of them."""

import hashlib
import hmac
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from audiflux.operators import audiences
from audiflux.plans import audience
from tests.helpers import assert_same_rows, rows_of
from tests.test_segment_files import _reason, _strict

SPACE = "\t\n\x0b\x0c\r "


def _clean(text):
    return "".join(c.lower() if c.isascii() else c for c in (text or "").strip(SPACE))


def _table(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_access_requests_find_every_entry(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    partials = _table(tables, "visitor_partials")
    asked = {_clean(r["id"]) for r in partials if len(r["segmentIds"] or []) < 2} - {""}
    found = [("visitor_partials", r["id"], s) for r in partials for s in r["segmentIds"] or [None]]
    lines = [_strict(r["line"].removeprefix("\ufeff").rstrip(SPACE)) for r in _table(tables, "segment_lines") if _reason(r["line"]) is None]
    for source, rows in [("segment_lists", _table(tables, "segment_lists")), ("segment_events", _table(tables, "segment_events")),
                         ("segment_lines", lines)]:
        found += [(source, v, r["id"]) for r in rows for v in r["visitorIds"] or []]
    for r in _table(tables, "object_puts"):
        body = _strict(r["body"] or "") or {}
        segment, visitors = body.get("segment"), body.get("visitors")
        found += [("object_puts", v, segment if isinstance(segment, str) else None)
                  for v in (visitors if isinstance(visitors, list) else []) if isinstance(v, str)]
    want = Counter((_clean(v), source, s) for source, v, s in found if _clean(v) in asked)
    assert len({source for _, source, _ in want}) == 5
    assert_same_rows(rows_of(audience.answer_access_requests(spark, tables)), [(*k, n) for k, n in want.items()])


def test_erased_visitors_are_not_found(spark, odd_dir):
    requests = spark.createDataFrame([(" A1\t",), ("a1",), ("",), (None,)], "id STRING")
    pairs = spark.createDataFrame([("lists", "a1 ", "s"), ("lists", "A1", "s"), ("lists", "b", "s"), ("lists", None, "s"), ("lists", "a1", None)],
                                  "source STRING, visitor STRING, segmentId STRING")
    assert_same_rows(rows_of(audiences.visitor_entries(pairs, requests)), [("a1", "lists", "s", 2), ("a1", "lists", None, 1)])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_partner_sees_pseudonyms_of_large_audiences(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    members = defaultdict(set)
    for r in _table(tables, "segment_lists"):
        members[_clean(r["id"])] |= {_clean(v) for v in r["visitorIds"] or []} - {""}
    want = [(i, hmac.new(b"s\xc3\xa9same", v.encode(), hashlib.sha256).hexdigest())
            for i, vs in members.items() if i and len(vs) >= 20 for v in vs]
    assert_same_rows(rows_of(audience.export_partner_audiences(spark, tables, "s\u00e9same")), want)


def test_the_secret_stays_out_of_plans(spark):
    segments = spark.createDataFrame([("s", ["a", "b"]), ("t", ["a"])], "id STRING, visitorIds ARRAY<STRING>")
    got = audiences.pseudonymous_audiences(segments, "open-sesame", smallest=2)
    assert "sesame" not in got._jdf.queryExecution().toString() and got.count() == 2
    for missing in ("", None):
        with pytest.raises(ValueError, match="secret"):
            audiences.pseudonymous_audiences(segments, missing)
