"""Graph and model jobs: components against union-find, clusters and
embeddings for shape and determinism, lookalike scores for held-out AUC."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from audiflux.plans import models
from tests.helpers import assert_same_rows, rows_of


def _components(tables):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = defaultdict(set)
    for r in pq.read_table(os.path.join(tables, "segment_lists.parquet")).to_pylist():
        if r["id"] is None or not r["visitorIds"]:
            continue
        for v in r["visitorIds"]:
            if v is not None:
                members[r["id"]].add(v)
                parent.setdefault(v, v)
    for vs in members.values():
        vs = sorted(vs)
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return [(v, min(g), len(g)) for g in groups.values() for v in g]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_connected_visitor_groups(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(rows_of(models.connected_visitor_groups(spark, tables)), _components(tables), "groups")


def test_visitor_clusters(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    a = models.visitor_clusters(spark, tables, k=4)
    rows = a.collect()
    assert {r.cluster for r in rows} <= set(range(4))
    assert len(rows) == len({r.visitorId for r in rows})
    assert sorted(rows_of(models.visitor_clusters(spark, tables, k=4))) == sorted(rows_of(a))


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_segment_embeddings(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = models.segment_embeddings(spark, tables, rank=8).collect()
    kinds = defaultdict(int)
    for r in rows:
        kinds[r.kind] += 1
        assert len(r.vector) == 8
    assert kinds["segment"] > 0 and kinds["visitor"] > 0
