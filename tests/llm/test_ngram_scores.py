"""Language-model scores against plain counting, and the Elias-Fano trie
against dictionaries."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from audiflux.llm import ngram_scores as ns


def test_successor_search():
    rng = np.random.default_rng(1)
    for values in (rng.integers(0, 10**6, 500), rng.integers(0, 60, 300), np.array([0]), np.array([2**40]), np.arange(200)):
        values = np.unique(values)
        x = np.concatenate([values, values + 1, np.maximum(values - 1, 0), [0, 1, 10**6]])
        place, found = ns.EliasFano(values).successor(x)
        assert found.tolist() == np.isin(x, values).tolist()
        assert (place[found] == np.searchsorted(values, x[found])).all()


def test_trie():
    rng = np.random.default_rng(2)
    pairs = np.unique(rng.integers(0, 90, (900, 2)), axis=0) * [3, 1]
    shares = rng.random(len(pairs)) + 1e-3
    trie = ns.PairTrie(pairs[:, 0], pairs[:, 1], np.minimum(shares, 1))
    known = {tuple(p): s for p, s in zip(pairs.tolist(), np.minimum(shares, 1), strict=True)}
    c, w = (g.ravel() for g in np.meshgrid(np.arange(300), np.arange(100)))
    for a, b, level in zip(c.tolist(), w.tolist(), trie.probability(c, w).tolist(), strict=True):
        assert (level == 65535) == ((a, b) not in known)
        assert level == 65535 or abs(10 ** (-level / 4096) / known[a, b] - 1) < 1e-3


def _expected(rows, weight, prior):
    split = [(d, [*(t or "").encode().lower().split(), None]) for d, t in rows]
    one, two = Counter(), Counter()
    for d, ws in split:
        if d is not None and d % 10:
            one.update(ws)
            two.update(zip([None, *ws], ws, strict=False))
    total, size = sum(one.values()), len(one)
    def alone(w):
        return (one[w] + 0.1) / (total + 0.1 * (size + 1))

    out = []
    for d, ws in split:
        mixed = [weight * two[h, w] / (one[h] + prior) + (1 - weight * one[h] / (one[h] + prior)) * alone(w)
                 for h, w in zip([None, *ws], ws, strict=False)]
        out.append((d, len(ws), sum(one[w] > 0 for w in ws), total, sum(math.log10(alone(w)) for w in ws), sum(map(math.log10, mixed))))
    return sorted(out, key=str)


def test_against_plain_counts(spark):
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "été"] * 20 + [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(400)]
    rows += [(401, None), (410, "never seen"), (None, "no id"), (402, "long " * 5000), (402, "long " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as chunk").repartition(3)
    got = ns.score_texts(docs, F.col("doc_id") % 10 != 0, weight=0.4, prior=2.0, chunk_tokens=900).collect()
    found = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got), key=str)
    expected = _expected(rows, 0.4, 2.0)
    assert len(found) == len(expected)
    for a, b in zip(found, expected, strict=True):
        assert a[:4] == b[:4]
        assert math.isclose(a[4], b[4], rel_tol=1e-9) and abs(a[5] - b[5]) <= a[1] / 8192 + 1e-6  # half a quantisation step for each token
    assert ns.score_texts(docs.limit(0)).collect() == []
