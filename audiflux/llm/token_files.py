"""Token ids of a corpus in wavelet-matrix files.

Each file holds the ids of consecutive documents.  The ids are stored as
bit planes, highest bit first; after each plane the ids with a zero bit
there move before those with a one bit.  With running counts of the ones, a
file answers which token is at a position, how often a token occurs before
a position, and where its k-th occurrence is, without a second index.

A file is two Arrow streams with compressed buffers: the documents (id and
number of tokens) and the planes.  Tasks write files under names of their
own and report them; files of failed attempts are never listed."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from audiflux.llm.words import slices
from audiflux.session import require_checkpoint_dir

READERS = 10_000  # most tasks that read files back
_BLOCK = 512  # bits between two running counts


class WaveletMatrix:
    """Planes of packed bits with a running count of ones every 512 bits."""

    def __init__(self, length: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.length, self.planes, self.counts = length, planes, counts
        self.zeros = [length - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if len(ids) == 0 or ids.max() < 1 << 16 else np.uint32)
        planes, counts = [], []
        for bit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
            per_block = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.int64)
            planes.append(packed)
            counts.append(np.concatenate([[0], np.cumsum(per_block)]))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, counts)

    def _ones(self, plane: int, end: int) -> int:
        block, rest = divmod(end, _BLOCK)
        at = block * _BLOCK // 8
        bits = np.unpackbits(self.planes[plane][at : at + _BLOCK // 8], bitorder="little")[:rest]
        return int(self.counts[plane][block]) + int(bits.sum())

    def _find(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) `bit` in a plane."""
        before = self.counts[plane] if bit else np.arange(len(self.counts[plane])) * _BLOCK - self.counts[plane]
        block = int(np.searchsorted(before, k, side="right")) - 1
        at = block * _BLOCK // 8
        bits = np.unpackbits(self.planes[plane][at : at + _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def access(self, position: int) -> int:
        """The token at `position`."""
        token = 0
        for p, zeros in enumerate(self.zeros):
            ones = self._ones(p, position)
            bit = self._ones(p, position + 1) - ones
            position = zeros + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for p, zeros in enumerate(self.zeros):
            a, z = self._ones(p, start), self._ones(p, end)
            start, end = (zeros + a, zeros + z) if token >> (len(self.zeros) - 1 - p) & 1 else (start - a, end - z)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of `token` before position `end`."""
        if token >> len(self.zeros):
            return 0
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of `token`."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        position = self._range(token, self.length)[0] + k
        for p in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - p) & 1
            position = self._find(p, bit, position - self.zeros[p] if bit else position)
        return position

    def tokens(self) -> np.ndarray:
        """All ids in their order."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for p in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[p], count=self.length, bitorder="little").astype(bool)
            below, out = out, np.empty_like(out)
            out[~ones] = below[: self.zeros[p]]
            out[ones] = below[self.zeros[p] :] | out.dtype.type(1 << (len(self.planes) - 1 - p))
        return out


def _file_system(uri: str):
    import pyarrow.fs as pafs

    return (pafs.LocalFileSystem(), uri) if uri.startswith("/") else pafs.FileSystem.from_uri(uri)


def write_file(uri: str, documents: pa.Table, ids: np.ndarray) -> None:
    matrix = WaveletMatrix.build(ids)
    planes = pa.table({
        "bits": pa.array([p.tobytes() for p in matrix.planes], pa.large_binary()),
        "ones": pa.array([c.tobytes() for c in matrix.counts], pa.large_binary()),
    })
    fs, path = _file_system(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(path) as out:
        for table in (documents, planes):
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table)


def read_file(uri: str) -> tuple[pa.Table, WaveletMatrix]:
    """The documents (id, n_tokens) of a file and its ids."""
    fs, path = _file_system(uri)
    with fs.open_input_file(path) as source:
        data = pa.BufferReader(source.read())
    documents = pa.ipc.open_stream(data).read_all()
    planes = pa.ipc.open_stream(data).read_all()
    length = sum(documents["n_tokens"].to_pylist())
    return documents, WaveletMatrix(
        length,
        [np.frombuffer(b, np.uint8) for b in planes["bits"].to_pylist()],
        [np.frombuffer(b, np.int64) for b in planes["ones"].to_pylist()],
    )


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0, file_tokens: int = 2_000_000) -> DataFrame:
    """Encode every text, append `end_id`, and write the ids in ascending order
    of `id_col`.  Returns the list of files: (start, path), where start is the
    number of ids in all files before.

    A new file begins once one has `file_tokens` ids; a document is never
    divided.  Null texts are empty, rows without an id come first, and rows
    with equal ids follow the order of their texts."""
    require_checkpoint_dir(docs.sparkSession)

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        tokenizer, part, number = Tokenizer.from_file(tokenizer_file), TaskContext.get().partitionId(), 0
        names, lengths, ids, total = [], [], [], 0

        def flush():
            path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            write_file(path, pa.table({"id": pa.array(names, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())}),
                       np.concatenate(ids))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path, "n": total}])

        for batch in slices(batches, 32):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for name, encoding in zip(batch.column(0).to_pylist(), tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                found = np.array([*encoding.ids, end_id], np.uint32)
                names.append(name)
                lengths.append(len(found))
                ids.append(found)
                total += len(found)
                if total >= file_tokens:
                    yield flush()
                    number += 1
                    names, lengths, ids, total = [], [], [], 0
        if names:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = (
        rows.repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInArrow(run, "part long, number long, path string, n long").checkpoint()
    )
    before, starts = 0, []
    for part, n in sorted(map(tuple, files.groupBy("part").agg(F.sum("n")).collect())):
        starts.append((part, before))
        before += n
    first = docs.sparkSession.createDataFrame(starts, "part long, before long")
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return files.join(first, "part").select(
        (F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"), "path"
    )


def read_documents(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, n_tokens, ids_crc32) of each document in the listed files."""

    def run(batches):
        for batch in batches:
            for start, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                documents, matrix = read_file(path)
                ids = matrix.tokens().astype("<u4")
                ends = np.cumsum(documents["n_tokens"].to_numpy())
                begins = ends - documents["n_tokens"].to_numpy()
                sums = [zlib.crc32(ids[a:z]) for a, z in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield from pa.table({
                    "id": documents["id"], "start": start + begins, "n_tokens": documents["n_tokens"], "crc": pa.array(sums, pa.int64()),
                }).to_batches()

    tasks = min(max(files.count(), 1), READERS)  # a given number, since the list alone would fit in one task
    out = files.repartition(tasks).mapInArrow(run, "id long, start long, n_tokens long, crc long")
    return out.withColumnsRenamed({"id": id_col, "crc": "ids_crc32"})
