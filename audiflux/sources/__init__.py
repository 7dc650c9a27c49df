"""Readers: Parquet tables, JSON Lines files and streams, message topics."""

from audiflux.sources.json_files import (
    json_scan,
    json_stream_scan,
    json_stream_scan_timed,
    read_json_lines,
    read_json_lines_stream,
)
from audiflux.sources.messages import message_stream_scan
from audiflux.sources.tables import read_table

__all__ = [
    "json_scan",
    "json_stream_scan",
    "json_stream_scan_timed",
    "message_stream_scan",
    "read_json_lines",
    "read_json_lines_stream",
    "read_table",
]
