"""The current row of every key of a stream that re-emits changed rows.

Each micro-batch's changed rows land in a folder of their own.  Every
`fold_every` batches, the last fold and the batches since are folded into one row
per key, so that `read_latest` reads one fold and fewer than `fold_every`
batches however long the query has run."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.streaming.common import batch_writer, latest_per_key, query_folder

FOLD_EVERY = 20


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Last components of the paths that match `pattern`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getName() for f in found or []]


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in _names(spark, pattern))


def _folds(spark: SparkSession, root: str, query: str) -> list[int]:
    """The last batches of the complete folds of `query`."""
    return [n for n in _numbers(spark, f"{root}/_latest/{query}/through=*")
            if _names(spark, f"{root}/_latest/{query}/through={n}/_SUCCESS")]


def _rows(spark: SparkSession, root: str, query: str, through: int | None = None) -> DataFrame | None:
    """The last fold of `query` before batch `through`, and all batches after it up to that one."""
    fold = max((n for n in _folds(spark, root, query) if through is None or n < through), default=None)
    batches = [n for n in _numbers(spark, f"{root}/{query}/batch=*")
               if (fold is None or n > fold) and (through is None or n <= through)]
    parts = []
    if fold is not None:
        parts.append(spark.read.parquet(f"{root}/_latest/{query}/through={fold}"))
    if batches:
        changed = spark.read.option("basePath", f"{root}/{query}").parquet(*[f"{root}/{query}/batch={n}" for n in batches])
        parts.append(changed.withColumn("batch", F.col("batch").cast("long")))
    return reduce(DataFrame.unionByName, parts) if parts else None


def latest_rows_writer(path: str, keys: list[str], fold_every: int = FOLD_EVERY,
                       keep_batches: bool = False) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function for update-mode results with one row per `keys`.

    Unless `keep_batches`, a batch's folder is removed one fold after the fold
    that took it in, if this run wrote it; what an earlier run left stays, unread."""
    root = path.rstrip("/")
    write_batch = batch_writer(root)
    made: list[tuple[int, str]] = []  # folders with the fold that makes them superfluous

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, batch_id)
        query = query_folder(spark, root).rsplit("/", 1)[1]
        made.append((batch_id, f"{root}/{query}/batch={batch_id}"))
        if (batch_id + 1) % fold_every:
            return
        before = max((n for n in _folds(spark, root, query) if n < batch_id), default=-1)
        folded = latest_per_key(_rows(spark, root, query, batch_id), keys, ("batch",), keep_order=True)
        target = f"{root}/_latest/{query}/through={batch_id}"
        folded.write.mode("overwrite").parquet(target)
        made.append((batch_id + 1, target))
        for until, folder in list(made):
            if until <= before and not keep_batches:
                _remove(spark, folder)
                made.remove((until, folder))

    return write


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of every key.  Of several queries that write to `path`,
    the one started last wins a key."""
    root = path.rstrip("/")
    rows = [(q, _rows(spark, root, q)) for q in sorted(_names(spark, f"{root}/query=*"))]
    found = [r.withColumn("query", F.lit(q)) for q, r in rows if r is not None]
    if not found:
        raise ValueError(f"no micro-batch has been written to {path}")
    return latest_per_key(reduce(DataFrame.unionByName, found), keys)
