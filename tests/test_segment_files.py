"""Raw segment export lines: permissive scan and strict validation,
checked line by line against plain-Python statements of the rules."""

import json
import os

import pyarrow.parquet as pq
import pytest

from audiflux.operators.segment_files import split_lines
from audiflux.plans.segment_files import scan_segment_files, validate_segment_files
from tests.helpers import assert_same_rows, rows_of

FOLDERS = ["odd", "sf0.01"]


def _lines(tables):
    return pq.read_table(os.path.join(tables, "segment_lines.parquet")).to_pylist()


def _strict(text):
    try:
        o = json.loads(text, parse_constant=lambda x: (_ for _ in ()).throw(ValueError(x)))
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _reason(line):
    t = line[1:] if line.startswith("\ufeff") else line
    t = t.rstrip(" \t\n\r\f\v")
    if t == "":
        return "blank"
    o = _strict(t)
    if o is None:
        return "malformed"
    ids = o.get("visitorIds")
    if not isinstance(o.get("id"), str) or not isinstance(ids, list) or not all(isinstance(x, str) for x in ids):
        return "schema"
    return None


def _text(x):
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))


def _scan(line):
    t = line[1:] if line.startswith("\ufeff") else line
    t = t[:-1] if t.endswith("\r") else t
    if t.strip() == "":
        return None
    o = _strict(t)
    if o is None:
        return (None, None)
    i = o.get("id")
    ids = o.get("visitorIds")
    return (
        None if i is None else _text(i),
        [None if x is None else _text(x) for x in ids] if isinstance(ids, list) else None,
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_segment_files(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    expected = [(r["path"], r["line_no"], _reason(r["line"])) for r in _lines(tables) if _reason(r["line"])]
    assert_same_rows(rows_of(validate_segment_files(spark, tables)), expected, "validate")


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_lines_partitions_all_lines(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    lines = spark.read.parquet(os.path.join(tables, "segment_lines.parquet"))
    good, bad = split_lines(lines)
    assert good.count() + bad.count() == lines.count()
    expected = []
    for r in _lines(tables):
        if _reason(r["line"]) is None:
            o = _strict(r["line"].lstrip("\ufeff"))
            expected.append((r["path"], o["id"], o["visitorIds"]))
    assert_same_rows(rows_of(good), expected, "valid")


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_segment_files(spark, data_dir, folder, tmp_dir):
    tables = os.path.join(data_dir, folder)
    rows = sorted(_lines(tables), key=lambda r: (r["path"], r["line_no"]))
    files = {}
    for r in rows:
        files.setdefault(r["path"], []).append(r["line"])
    for path, lines in files.items():
        p = os.path.join(tmp_dir, path)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    expected = [s for s in (_scan(r["line"]) for r in rows) if s is not None]
    assert_same_rows(rows_of(scan_segment_files(spark, tmp_dir)), expected, "scan")


@pytest.mark.parametrize("folder", FOLDERS)
def test_segment_export_changes(spark, data_dir, folder):
    import re

    from audiflux.plans.segment_files import segment_export_changes

    tables = os.path.join(data_dir, folder)
    sets = {}
    for r in _lines(tables):
        if _reason(r["line"]) is None:
            o = _strict(r["line"].lstrip("\ufeff"))
            day = re.search(r"dt=(\d{4}-\d{2}-\d{2})", r["path"]).group(1)
            sets.setdefault(o["id"], {}).setdefault(day, set()).update(v for v in o["visitorIds"] if v is not None)
    expected = []
    for seg, by_day in sets.items():
        prev = None
        for day in sorted(by_day):
            cur = by_day[day]
            before = by_day[prev] if prev else set()
            expected.append((seg, day, len(cur), len(cur - before), len(before - cur)))
            prev = day
    got = [(r.id, r.export_day.isoformat(), r.visitors, r.added, r.removed)
           for r in segment_export_changes(spark, tables).collect()]
    assert_same_rows(got, expected, "export changes")


def test_export_changes_skip_lines_without_an_export_day(spark, tmp_dir):
    line = '{"id": "s", "visitorIds": ["v"]}'
    rows = [("x/a.jsonl", line), ("dt=2025-13-40/a.jsonl", line), ("dt=2025-03-04/a.jsonl", line)]
    spark.createDataFrame(rows, "path STRING, line STRING").write.parquet(f"{tmp_dir}/segment_lines.parquet")
    from audiflux.plans.segment_files import segment_export_changes

    assert [str(r.export_day) for r in segment_export_changes(spark, tmp_dir).collect()] == ["2025-03-04"]
