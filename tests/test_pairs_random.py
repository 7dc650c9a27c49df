"""The segment-pair operators against brute force on random small tables,
with blocks of 1 or 2 segments and many ties, and on a table where all visitors
are busy."""

import random
from collections import defaultdict
from itertools import permutations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audiflux.operators.pairs import segment_containment, segment_cooccurrence_top, segment_overlap
from audiflux.schemas import SEGMENT

segs = st.sampled_from([f"s{i}" for i in range(7)] + [None])
visitors = st.lists(st.one_of(st.none(), st.sampled_from([f"v{i}" for i in range(6)])), max_size=6)
tables = st.lists(st.tuples(segs, st.one_of(st.none(), visitors)), min_size=1, max_size=14)


def _sets(rows):
    s = defaultdict(set)
    for seg, vs in rows:
        if seg is not None and vs:
            s[seg] |= {v for v in vs if v is not None}
    return {k: v for k, v in s.items() if v}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables, st.sampled_from([1, 2]))
def test_pairs_match_brute_force(spark, rows, cap):
    df = spark.createDataFrame(rows, SEGMENT)
    sets = _sets(rows)
    shared = {(a, b): len(sets[a] & sets[b]) for a, b in permutations(sets, 2)}

    want_overlap = sorted((a, b, n, n / len(sets[a] | sets[b])) for (a, b), n in shared.items() if a < b and n >= 2)
    got_overlap = sorted(tuple(r) for r in segment_overlap(df, 2, cap).collect())
    assert [g[:3] for g in got_overlap] == [w[:3] for w in want_overlap]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got_overlap, want_overlap))

    want_cont = sorted((a, b, len(sets[a]), len(sets[b])) for (a, b), n in shared.items() if n == len(sets[a]))
    assert sorted(tuple(r) for r in segment_containment(df, cap).collect()) == want_cont

    want_top = []
    for a in sets:
        ranked = sorted(((-n, b) for (x, b), n in shared.items() if x == a and n > 0))[:3]
        want_top += [(a, i + 1, b, -n) for i, (n, b) in enumerate(ranked)]
    assert sorted(tuple(r) for r in segment_cooccurrence_top(df, 3, cap).collect()) == sorted(want_top)


def test_thousands_of_busy_visitors(spark):
    """Every segment holds a good part of 3,000 visitors, each held by many segments."""
    draw = random.Random(5)
    rows = [(f"s{i:03d}", [f"v{n}" for n in range(3000) if draw.random() < (0.6 if n < 40 else share)])
            for i, share in enumerate([0.002] * 30 + [0.05] * 40 + [0.5] * 30)]
    rows += [("inner", rows[-1][1][:500]), ("twin", rows[-1][1])]
    df = spark.createDataFrame(rows, SEGMENT)
    sets = _sets(rows)
    shared = {(a, b): len(sets[a] & sets[b]) for a, b in permutations(sets, 2)}
    assert {tuple(r)[:3] for r in segment_overlap(df, 5, 16).collect()} == {(a, b, n) for (a, b), n in shared.items() if a < b and n >= 5}
    assert {(r.sub_id, r.super_id) for r in segment_containment(df, 16).collect()} == {p for p, n in shared.items() if n == len(sets[p[0]])}
    for rare in (30, 50):
        got = {(r.id, r.rank): (r.other_id, r.shared) for r in segment_cooccurrence_top(df, 5, 16, rare).collect()}
        want = {(a, i + 1): (b, -n) for a in sets
                for i, (n, b) in enumerate(sorted((-shared[a, b], b) for b in sets if b != a and shared[a, b])[:5])}
        assert got == want
