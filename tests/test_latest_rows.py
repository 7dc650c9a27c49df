"""The current table of a stream that re-emits changed rows."""

import os

from pyspark.sql import functions as F

from audiflux.streaming.latest import latest_rows_writer, read_latest

KEYS = ["key"]


def _batch(spark, n):
    """Batch n changes the null key, key n and key n // 2."""
    return spark.range(1).select(F.explode(F.array(F.lit(None).cast("string"), F.lit(f"k{n}"), F.lit(f"k{n // 2}"))).alias("key")
                                 ).distinct().withColumn("count", F.lit(n).cast("long"))


def _expected(last):
    out = {None: last}
    for n in range(last + 1):
        out[f"k{n}"] = out[f"k{n // 2}"] = n
    return out


def test_files_read_stay_constant(spark, tmp_dir):
    write = latest_rows_writer(tmp_dir, KEYS, fold_every=5)
    read = []
    for n in range(50):
        if n == 23:  # a restart that repeats the last batch
            write = latest_rows_writer(tmp_dir, KEYS, fold_every=5)
            write(_batch(spark, 22), 22)
        write(_batch(spark, n), n)
        if n % 7 == 4 or n == 49:
            now = read_latest(spark, tmp_dir, KEYS)
            assert {r.key: r["count"] for r in now.collect()} == _expected(n)
            read.append(len({os.path.dirname(f) for f in now.inputFiles()}))
    assert max(read) <= 5
    query = next(f for f in os.listdir(tmp_dir) if f.startswith("query="))
    left = {int(f.split("=")[1]) for f in os.listdir(f"{tmp_dir}/{query}")}
    assert {n for n in left if n >= 23} == set(range(45, 50))


def test_every_batch_can_be_kept(spark, tmp_dir):
    write = latest_rows_writer(tmp_dir, KEYS, fold_every=2, keep_batches=True)
    for n in range(7):
        write(_batch(spark, n), n)
    assert spark.read.parquet(tmp_dir).select("batch").distinct().count() == 7
    assert {r.key: r["count"] for r in read_latest(spark, tmp_dir, KEYS).collect()} == _expected(6)
