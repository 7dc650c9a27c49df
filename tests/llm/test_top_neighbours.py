"""Exact nearest rows by inner product against all pairs."""

import math
import random

from audiflux.llm.top_neighbours import top_neighbours


def _expected(rows, k):
    data = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in data.items():
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in data.items() if i != q and len(a) == len(b))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def _found(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    return sorted(map(tuple, top_neighbours(df.withColumn("id", df.vec_id), df.where("vec_id % 50 = 0"), **options).collect()))


def test_against_all_pairs(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 12]]) for i in range(900)]
    rows += [(i, [0.5] * 8) for i in range(900, 1300)]  # a third of all rows are equal
    rows += [(1300, None), (1350, [None] * 8), (1400, [math.nan] * 8), (1450, [math.inf] * 8), (None, [1.0] * 8), (0, rows[0][1])]
    rows += [(-50, [1.0, 2.0]), (-49, [3.0, -4.0]), (1500, []), (1501, []), (1550, [1e12] * 3), (1551, [7.0] * 3)]
    assert _found(spark, rows, block_rows=90) == _expected(rows, 5)
    assert _found(spark, rows, k=1, pivots=3) == _expected(rows, 1)


def test_few_or_no_rows(spark):
    assert _found(spark, []) == []
    assert _found(spark, [(50, [1.0])]) == []
    assert _found(spark, [(50, [1.0]), (51, [2.0])]) == [(50, 1, 51, 256 * 512)]
