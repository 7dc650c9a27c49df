"""Tables replaced as a whole: each write goes to a new version folder and
a small pointer file is swapped only after the version is complete, so
readers see the old table or the new one, never a half-written one.
Earlier versions are kept."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_current"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the table's current version, or None if it has none."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    v = current_version(spark, root)
    if not v:
        return None
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(v)


def new_version(root: str) -> str:
    """A fresh version folder path under `root` (not yet created)."""
    name = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{name}"


def point_to(spark: SparkSession, root: str, version_path: str) -> None:
    """Make `version_path` (a folder under `root`) the current version: the
    pointer file is written beside it and renamed over the old pointer, an
    atomic replacement on HDFS-like file systems."""
    name = version_path.rstrip("/").rsplit("/", 1)[-1]
    fs, tmp, jvm = _fs(spark, f"{root.rstrip('/')}/.{POINTER}-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{POINTER}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, final, opts)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to the new folder `path` and read it from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def older_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the table's versions other than the current one."""
    current = current_version(spark, root)
    fs, pattern, _ = _fs(spark, f"{root.rstrip('/')}/v-*")
    found = [f"{root.rstrip('/')}/{s.getPath().getName()}" for s in fs.globStatus(pattern) or []]
    return sorted(p for p in found if p != current)


def replace_table(df: DataFrame, root: str, partition_by=None, fmt: str = "parquet") -> str:
    """Write `df` as a new version of the table at `root`, then point the
    table at it.  Returns the version path."""
    target = new_version(root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.format(fmt).save(target)
    point_to(df.sparkSession, root, target)
    return target
