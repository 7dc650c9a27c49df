"""SimHash near duplicates against a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from audiflux.llm import simhash


def _slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = max(1, len(words) - 3)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(n)] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _expected(rows):
    fps = [_slow_fingerprint(t) for _, t in rows]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if label[i] != label[j] and (fps[i] ^ fps[j]).bit_count() <= 4:
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = [new if x == old else x for x in label]
                    changed = True
    least = {}
    for (d, _), x in zip(rows, label, strict=True):
        if d is not None:
            least[x] = min(d, least.get(x, d))
    return sorted(((d, f"{f:016x}", least.get(x)) for (d, _), f, x in zip(rows, fps, label, strict=True)), key=str)


def _rows():
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)] + ["Été", "ÀB"]
    rows = [(100 - i, None if i % 2 else " \t\n") for i in range(4)]
    rows += [(200, "one"), (201, "ONE"), (202, "one two three four"), (203, "one  two\tthree\x0bfour"), (None, "one"), (200, "one")]
    d = 300
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 40, 900]))
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((d, " ".join(copy)))
            d += 1
    return rows


def test_any_four_positions_hold_a_triple():
    from itertools import combinations

    assert len(simhash.TRIPLES) == 20
    assert all(any(set(t) <= set(c) for t in simhash.TRIPLES) for c in combinations(range(8), 4))


def test_against_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = _expected(rows)
    for limit in (2000, 1):  # with 1, every shared posting takes the way of long ones
        got = simhash.near_duplicates(docs.withColumn("fp", docs.text), posting_limit=limit)
        assert got.columns == ["doc_id", "fingerprint", "component_id"]
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_links_do_not_depend_on_the_posting_limit(spark, max_bits):
    rng = random.Random(max_bits)
    fps = set()
    for _ in range(8):
        fp = rng.getrandbits(63)
        for _ in range(25):  # a chain that drifts a few bits at a time
            fp ^= sum({1 << rng.randrange(63) for _ in range(rng.randint(1, max_bits + 1))})
            fps.add(fp)
    near = {(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= max_bits}
    classes = spark.createDataFrame([(f,) for f in fps], "fp long")
    for limit in (1, 2000):
        found = {tuple(sorted(r)) for r in simhash.links(classes, max_bits, limit).collect()}
        assert found <= near and _groups(fps, found) == _groups(fps, near)


def _groups(nodes, pairs):
    label = {n: n for n in nodes}
    for a, b in pairs:
        old, new = label[a], label[b]
        label = {n: new if x == old else x for n, x in label.items()}
    groups = {}
    for n, x in label.items():
        groups.setdefault(x, set()).add(n)
    return sorted(map(sorted, groups.values()))
