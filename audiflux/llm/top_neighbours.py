"""Exact top-k inner products by a Voronoi join.

A sample of vectors serves as pivots, and every vector joins the cell of its
nearest pivot.  A cell's summary, its size and radius, bounds the score that
any of its vectors can reach with a query: the pivot's own score, give or
take the query's length times the radius.  A query first adds up cells by
their least possible scores until they hold k vectors; the score reached
there is safe, and only cells that may exceed it get a copy of the query.
Cells are solved in blocks of bounded size, and a query's best rows from
all blocks are merged.

Of equal vectors only the k + 1 rows with the smallest ids can be among a
query's best k, so the others are left out before anything is moved."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiflux.llm.words import slices
from audiflux.session import require_checkpoint_dir


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(id, v): each component times `scale`, rounded down, as packed 64-bit
    integers.  Rows without an id, and vectors that are null or hold a null or
    a non-finite component, are left out."""

    def run(batches):
        for batch in slices(batches, 4096):
            ids, out = [], []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is not None and v.is_valid and v.values.null_count == 0:
                    x = v.values.to_numpy().astype(np.float64)
                    if np.isfinite(x).all():
                        ids.append(i)
                        out.append(np.floor(x * scale).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["id", "v"])

    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).mapInArrow(run, "id long, v binary")


def _matrix(column) -> np.ndarray:
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.int64).reshape(len(parts), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point where all sums stay below 2**53."""
    most = max(1, int(np.abs(a).max(initial=0))) * max(1, int(np.abs(b).max(initial=0))) * max(1, a.shape[1])
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class _Cells:
    """Pivots of one dimension each, with the summaries of their cells once known."""

    def __init__(self, pivots: list[bytes]):
        self.pivots = {}
        for n, p in enumerate(pivots):
            self.pivots.setdefault(len(p), []).append((n, np.frombuffer(p, np.int64).astype(np.float64)))

    def _of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.pivots.get(size) or [(-1 - size, np.zeros(size // 8))]
        return np.array([n for n, _ in own]), np.array([p for _, p in own]).reshape(len(own), -1)

    def nearest(self, vectors: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and its distance to the pivot."""
        cells, distances = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            names, pivots = self._of(size)
            x = np.frombuffer(b"".join(vectors[r] for r in rows), np.int64).astype(np.float64).reshape(len(rows), -1)
            best = ((pivots**2).sum(axis=1) - 2 * (x @ pivots.T)).argmin(axis=1)
            cells[rows], distances[rows] = names[best], np.sqrt(((x - pivots[best]) ** 2).sum(axis=1))
        return cells, distances

    def reachable(self, query: bytes, k: int, summary: dict[int, tuple[int, float, int]]) -> list[tuple[int, int]]:
        """(cell, block) of all cells that may hold one of the query's best k."""
        names, pivots = self._of(len(query))
        there = np.array([n in summary for n in names.tolist()])
        if not there.any():
            return []
        names, pivots = names[there], pivots[there]
        count, radius, blocks = (np.array(x) for x in zip(*(summary[n] for n in names.tolist()), strict=True))
        q = np.frombuffer(query, np.int64).astype(np.float64)
        middle, spread = pivots @ q, np.sqrt(q @ q) * radius
        slack = 1 + 1e-9 * (np.abs(middle) + spread)  # for rounding
        low, high = middle - spread - slack, middle + spread + slack
        order = np.argsort(-low)
        enough = np.flatnonzero(np.cumsum(count[order]) >= k + 1)  # one may be the query itself
        safe = low[order[enough[0]]] if len(enough) else -np.inf
        return [(n, b) for n, m in zip(names[high >= safe].tolist(), blocks[high >= safe].tolist(), strict=True) for b in range(m)]


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                   scale: float = 256.0, pivots: int = 64, block_rows: int = 50_000) -> DataFrame:
    """(query_id, rank, id_col, score): the k rows of `vectors` with the highest
    integer inner product for each row of `queries`, all if there are fewer.

    Equal scores rank by the smaller id.  A row is never its own neighbour;
    neither are vectors of another length.  Repeated rows count once, and
    scores must fit 64 bits."""
    spark = vectors.sparkSession
    require_checkpoint_dir(spark)
    same = Window.partitionBy("v").orderBy("id")
    data = scaled(vectors, id_col, vector_col, scale).distinct().withColumn("n", F.row_number().over(same))
    data = data.where(F.col("n") <= k + 1).select("id", "v").checkpoint()
    sample = [bytes(r.v) for r in data.orderBy(F.xxhash64("id"), "id", "v").limit(pivots).select("v").distinct().collect()]
    cells = _Cells(sorted(sample))

    def place(batches):
        for batch in slices(batches, 4096):
            found, distances = cells.nearest(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(distances)], ["id", "v", "cell", "distance"])

    placed = data.mapInArrow(place, "id long, v binary, cell long, distance double").checkpoint()
    summary = {
        r.cell: (r.n, r.radius, math.ceil(r.n / block_rows))
        for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()
    }
    asked = scaled(queries, id_col, vector_col, scale).distinct().checkpoint()
    groups = max(1, math.ceil(asked.count() / block_rows))

    def send(batches):
        for batch in slices(batches):
            rows = [(i, v, c, b) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for c, b in cells.reachable(v, k, summary)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "v", "cell", "block"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, names = left["id"].to_numpy(), right["id"].to_numpy()
        out = [[], [], []]
        if len(ids) and len(names):
            order = np.argsort(ids, kind="stable")
            ids, x, q = ids[order], _matrix(left["v"])[order], _matrix(right["v"])
            for start in range(0, len(names), 256):
                scores = _products(q[start : start + 256], x)
                for name, row in zip(names[start : start + 256].tolist(), scores, strict=True):
                    keep = np.flatnonzero(ids != name)
                    if len(keep) > k:
                        own = row[keep]
                        keep = keep[own >= np.partition(own, len(own) - k)[len(own) - k]]
                    keep = keep[np.argsort(-row[keep], kind="stable")][:k]
                    out[0] += [name] * len(keep)
                    out[1] += ids[keep].tolist()
                    out[2] += row[keep].tolist()
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), out, strict=True)})

    blocks = F.coalesce(F.create_map(*[F.lit(x) for c, s in summary.items() for x in (c, s[2])])[F.col("cell")], F.lit(1)) if summary else F.lit(1)
    left = placed.select("id", "v", "cell", F.pmod(F.xxhash64("id"), blocks).cast("long").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    right = asked.mapInArrow(send, "id long, v binary, cell long, block long").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    keys = ["cell", "block", "part"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, "query_id long, id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
