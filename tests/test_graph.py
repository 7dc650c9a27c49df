"""Connected components on graphs with long chains, hubs and odd rows."""

import random

from audiflux.operators.graph import connected_components, connected_groups


def _expected(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def _found(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graphs_with_hub_and_odd_rows(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    pairs += [(1000, 1000 + i) for i in range(1, 200)] + [(None, 3), (4, None), (9999, 9999), (-5, 7)]
    assert _found(spark, pairs) == _expected(pairs)


def test_no_edges(spark):
    assert _found(spark, []) == {}


def test_long_chain_of_visitors_is_one_group(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    rows = [(f"s{i}", [f"v{order[i]:04d}", f"v{order[i + 1]:04d}"]) for i in range(999)]
    got = connected_groups(spark.createDataFrame(rows, "id string, visitorIds array<string>")).collect()
    assert len(got) == 1000
    assert {(r.group_id, r.group_size) for r in got} == {("v0000", 1000)}
