"""Named-object sink: one object per row, or per run of rows with one key.

Spark's file writers cannot name a file per row, so each task opens one
`pyarrow.fs` client for its partition and writes its rows' objects; a
retried task rewrites the same names, so reruns give the same objects.
On object stores the content type is set to `application/json`.

The names written are kept in a table beside the objects, the manifest.
`list_objects` reads the objects that it names: directory listings of Spark
leave out names that begin with '_' or '.', and a store of many objects takes
long to list.

A local file system limits each path component to 255 bytes, which object
names do not.  Only there, names are laid out reversibly: '%' is written
as '%25', and a component longer than 240 bytes is cut into pieces, every
piece but the last ending in '%+'.  Folders end in '%-', so that `a` and
`a/b` can both exist."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PIECE = 240
#: Objects that a reading task passes on together: so many, or fewer of so many bytes.
_HELD_OBJECTS = 1000
_HELD_BYTES = 1 << 20
_WRITTEN = [("%+/", ""), ("%-/", "/"), ("%25", "%")]


def _is_local(base_uri: str) -> bool:
    return base_uri.startswith("/") or base_uri.startswith("file:")


def local_name(key: str) -> str:
    """The on-disk relative path of object `key` on a local file system."""
    parts = []
    folders = key.count("/")
    for n, comp in enumerate(key.replace("%", "%25").split("/")):
        raw = comp.encode("utf-8")
        while len(raw) > _PIECE:
            cut = _PIECE
            while cut > 0 and (raw[cut] & 0xC0) == 0x80:
                cut -= 1
            parts.append(raw[:cut].decode("utf-8") + "%+")
            raw = raw[cut:]
        parts.append(raw.decode("utf-8") + ("%-" if n < folders else ""))
    return "/".join(parts)


def object_name(local: str) -> str:
    """Inverse of `local_name`."""
    for written, meant in _WRITTEN:
        local = local.replace(written, meant)
    return local


def _filesystem(base_uri: str):
    """The file system and root path of a location, which may use Hadoop's name for S3."""
    import pyarrow.fs as pafs

    if base_uri.startswith("/"):
        fs, root = pafs.LocalFileSystem(), base_uri
    else:
        fs, root = pafs.FileSystem.from_uri(base_uri.replace("s3a://", "s3://", 1))
    return fs, root.rstrip("/")


def manifest_path(base_uri: str) -> str:
    """Where the names of the objects under `base_uri` are kept."""
    return f"{base_uri.rstrip('/')}-manifest"


def object_sink(objects: DataFrame, base_uri: str, key_col: str = "key", value_col: str = "value",
                part_col: str | None = None, content_type: str = "application/json") -> None:
    """Store each row's `value_col` (UTF-8) as the object named `key_col`
    under `base_uri`.  Keys must be unique, non-null and relative.

    With `part_col`, an object is the values of all rows with its key, joined in
    the order of that column.  Its writer holds one part at a time."""
    local = _is_local(base_uri)
    if part_col:
        objects = objects.repartition(key_col).sortWithinPartitions(key_col, part_col)

    def write_partition(rows) -> Iterator[tuple[str]]:
        fs, root = _filesystem(base_uri)
        made, key, out = set(), None, None
        for row in rows:
            if out is None or row[0] != key:
                if out:
                    out.close()
                key = row[0]
                path = f"{root}/{local_name(key) if local else key}"
                parent = path.rsplit("/", 1)[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                out = fs.open_output_stream(path, metadata=None if local else {"Content-Type": content_type})
                yield (key,)
            out.write(row[1].encode("utf-8"))
        if out:
            out.close()

    # Rows reach Python in batches of about a megabyte, however long the values are.
    names = objects.select(key_col, value_col).rdd.mapPartitions(write_partition)
    objects.sparkSession.createDataFrame(names, "object_key STRING").write.mode("append").parquet(manifest_path(base_uri))


def _objects(keys: list[str], bodies: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(bodies, pa.binary())], ["object_key", "body"])


def list_objects(spark: SparkSession, base_uri: str) -> DataFrame:
    """The stored objects: (object_key, size in bytes, body as UTF-8).
    Objects removed since they were written are left out."""
    local = _is_local(base_uri)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _filesystem(base_uri)
        keys, bodies, held = [], [], 0
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                try:
                    with fs.open_input_stream(f"{root}/{local_name(key) if local else key}") as stream:
                        body = stream.read()
                except FileNotFoundError:
                    continue
                keys.append(key)
                bodies.append(body)
                held += len(body)
                if held >= _HELD_BYTES or len(keys) >= _HELD_OBJECTS:
                    yield _objects(keys, bodies)
                    keys, bodies, held = [], [], 0
        if keys:
            yield _objects(keys, bodies)

    names = spark.read.schema("object_key STRING").parquet(manifest_path(base_uri)).distinct()
    return names.mapInArrow(read, "object_key STRING, body BINARY").select(
        "object_key", F.octet_length("body").cast("long").alias("size"), F.col("body").cast("string").alias("body"))
