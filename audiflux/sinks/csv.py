"""Headerless CSV output that reads back exactly.

Spark's CSV defaults trim padding and read an empty string back as null.
These options keep padding, double embedded quotes, write null as `\\N`
and read `""` back as the empty string, so ids survive the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARK = "\\N"

WRITE_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": NULL_MARK,
}

READ_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None, **options) -> None:
    """Write `df` as headerless CSV; by default fails if `path` exists."""
    w = df.write.mode(mode).options(**{**WRITE_OPTIONS, **options})
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Read CSV written by `csv_sink` with a declared schema."""
    return spark.read.schema(schema).options(**{**READ_OPTIONS, **options}).csv(path)
