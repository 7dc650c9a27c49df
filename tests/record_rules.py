"""Plain-Python statement of the message record rules, row by row, used as
a brute-force check of the Spark jobs on small tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def _no_constants(x):
    raise ValueError(x)


def load(tables_dir: str, name: str = "topic_messages"):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def one_object(text):
    try:
        o = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return o if isinstance(o, dict) else None


def _text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


def parse(row):
    if row["value"] is None:
        return None
    o = one_object(decode(row["value"]))
    if o is None:
        return None
    rid = o.get("id") if isinstance(o.get("id"), str) else None
    body = o.get("body")
    if isinstance(body, dict):
        header = body.get("header") if isinstance(body.get("header"), str) else None
        if "footers" not in body:
            footers = []
        elif isinstance(body["footers"], list):
            footers = [_text(x) for x in body["footers"]]
        else:
            footers = None
    else:
        header, footers = None, None
    return (row["topic"], row["partition"], row["offset"], row["timestamp"], decode(row["key"]), rid, header, footers)


def reason(row):
    v, k = row["value"], row["key"]
    if v is None:
        return "null_value"
    if k is None:
        return "null_key"
    if len(k) == 0:
        return "empty_key"
    try:
        text = bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    o = one_object(text)
    if o is None:
        return "not_json"
    if not isinstance(o.get("id"), str):
        return "bad_record"
    if "body" in o and o["body"] is not None:
        b = o["body"]
        if not isinstance(b, dict):
            return "bad_record"
        if b.get("header") is not None and not isinstance(b["header"], str):
            return "bad_record"
        f = b.get("footers")
        if f is not None and not (isinstance(f, list) and all(isinstance(x, str) for x in f)):
            return "bad_record"
    return None
