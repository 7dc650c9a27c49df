"""Parquet tables addressed by folder and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table `name` from `tables_dir`, selecting only `columns` so the
    Parquet scan reads no other column."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
