"""Column functions: built-in Spark expressions only, so they stay inside
whole-stage code generation and work on batch and streaming frames alike."""

from audiflux.functions.records import bucket_key, build_record, encode_json, label_sequence
from audiflux.functions.text import (
    decode_utf8,
    join_ids,
    percent_encode,
    utf8_length,
)
from audiflux.functions.time import hour_start, utc_day, utc_day_start

__all__ = [
    "decode_utf8",
    "hour_start",
    "percent_encode",
    "utc_day",
    "utc_day_start",
    "utf8_length",
]
