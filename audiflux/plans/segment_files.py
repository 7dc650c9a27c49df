"""Jobs over raw segment export lines (`segment_lines`, or files of them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.operators.aggregate import invert_distinct
from audiflux.operators.segment_files import dated_lines, latest_exports, validate_lines
from audiflux.operators.timed import export_changes
from audiflux.schemas import SEGMENT
from audiflux.session import require_checkpoint_dir, work_folder
from audiflux.sinks.tables import replace_table, written
from audiflux.sources.json_files import read_json_lines
from audiflux.sources.tables import read_table


def scan_segment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Segment rows of the JSON Lines files under `folder`, read
    permissively with the declared schema (as the inversion jobs see them)."""
    return read_json_lines(spark, folder, SEGMENT)


def validate_segment_files(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Failing export lines with their first reason, kept in the new folder
    `quarantine`.  `operators.segment_files.split_lines` passes valid lines on."""
    lines = read_table(spark, tables_dir, "segment_lines", ["path", "line_no", "line"])
    return written(validate_lines(lines), quarantine or work_folder(spark, "failing-lines"))


def rebuild_visitors_from_exports(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                                  quarantine: str | None = None) -> DataFrame:
    """The visitor table from every segment's latest export, as the new version
    of the table at `table_root` (by default a new table).  Lines that are
    invalid or lie in no single export day go to the new folder `quarantine`."""
    lines = read_table(spark, tables_dir, "segment_lines", ["path", "line_no", "line"])
    require_checkpoint_dir(spark)
    checked = dated_lines(lines).checkpoint()
    written(checked.where(F.col("reason").isNotNull()).select("path", "line_no", "reason"),
            quarantine or work_folder(spark, "failing-lines"))
    visitors = invert_distinct(latest_exports(checked.where(F.col("reason").isNull())))
    return spark.read.parquet(replace_table(visitors, table_root or work_folder(spark, "visitor-lists")))


def segment_export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and export day (the dt= folder of its file): visitors
    exported, added and removed since the segment's previous export.  Only
    valid lines that lie in a single export day count."""
    lines = dated_lines(read_table(spark, tables_dir, "segment_lines", ["path", "line"]))
    return export_changes(lines.where(F.col("reason").isNull()).select("id", "visitorIds", "export_day"))
