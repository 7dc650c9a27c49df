"""Fields and types that JSON texts really hold.

Texts are read with Python's parser: Spark's own readers want a schema first,
or reject objects that repeat a name."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_ESCAPED = str.maketrans({"%": "%25", ".": "%2E", "[": "%5B", "]": "%5D"})


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_parser = json.JSONDecoder(parse_int=float, parse_constant=_reject)


def fields_of(value: bytes | None) -> Counter:
    """How often each (path, type) occurs below the object that `value` spells;
    nothing if it is no UTF-8 text of one JSON object."""
    try:
        top = _parser.decode((value or b"").decode().removeprefix("\ufeff"))
    except (ValueError, RecursionError):
        return Counter()
    found, open_ = Counter(), [("", top)] if isinstance(top, dict) else []
    while open_:
        path, holder = open_.pop()
        if isinstance(holder, dict):
            items = [(f"{path}.{name.translate(_ESCAPED)}" if path else name.translate(_ESCAPED), v) for name, v in holder.items()]
        else:
            items = [(f"{path}[]", v) for v in holder]
        found.update((p, _TYPES[type(v)]) for p, v in items)
        open_ += [(p, v) for p, v in items if isinstance(v, (dict, list))]
    return found


def payload_fields(texts: DataFrame) -> DataFrame:
    """(source, path, type, texts, occurrences) for `texts` (source, value).

    Names are joined by '.', and '[]' stands for the elements of an array.
    `texts` counts the values with such a field, `occurrences` all such fields.
    Values that are not one JSON object, or nest deeper than Python's parser
    goes (some thousand levels), are left out.  Counts are combined within each
    batch of rows before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, occurrences = Counter(), Counter()
            for source, value in zip(batch["source"].to_pylist(), batch["value"].to_pylist(), strict=True):
                for (path, kind), n in fields_of(value).items():
                    key = source, path.encode("utf-8", "replace").decode(), kind
                    texts[key] += 1
                    occurrences[key] += n
            rows = [(*key, n, occurrences[key]) for key, n in texts.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("source", pa.string()), ("path", pa.string()), ("type", pa.string()), ("texts", pa.int64()), ("occurrences", pa.int64())])
    counted = texts.select("source", F.col("value").cast("binary").alias("value")).mapInArrow(
        count, "source STRING, path STRING, type STRING, texts BIGINT, occurrences BIGINT")
    return counted.groupBy("source", "path", "type").agg(F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences"))
