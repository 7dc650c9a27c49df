"""The batch inversion job: segment exports as JSON Lines in, one CSV line
per visitor out ("visitorId,seg1;seg2;...").

Plan: JSON scan with the declared schema -> explode (Catalyst infers the
non-empty-list filter) -> partial collect per map task -> one shuffle on
visitorId -> final collect and sort -> CSV writer.  A hot visitor's list is
pre-combined map-side, so its reducer merges one buffer per map task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiflux.operators.aggregate import invert
from audiflux.schemas import SEGMENT
from audiflux.sinks.csv import csv_sink, read_csv
from audiflux.sources.json_files import json_scan

VISITOR_CSV = "visitorId STRING, segmentIds STRING"


def invert_segments_frame(spark: SparkSession, input_path: str, sep: str = ";") -> DataFrame:
    """The inversion of the JSON Lines under `input_path`, unwritten."""
    return invert(json_scan(spark, input_path, SEGMENT), sep)


def invert_segments_job(spark: SparkSession, input_path: str, output_path: str, sep: str = ";") -> None:
    """Read segment exports from `input_path` and write per-visitor lists to
    `output_path` as headerless CSV; fails if `output_path` exists."""
    csv_sink(invert_segments_frame(spark, input_path, sep), output_path)


def read_visitor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the job's output back with its declared schema."""
    return read_csv(spark, path, VISITOR_CSV)
