"""Benchmark passages: edit distance against a table of all prefixes, and
planted near copies among documents that hold none."""

import random

from audiflux.llm import decontamination as dc


def _slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(400):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(90))] for _ in "ab")
        assert dc.edit_distance(a, b) == _slow_distance(a, b)


def test_planted_copies(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "and"] * 60 + [f"w{i}é" for i in range(400)]

    def text(k):
        return rng.choices(vocabulary, k=k)

    items = [(i, text(rng.choice([1, 3, 8, 30, 60]))) for i in range(60)]
    docs, expected = [], set()
    for d in range(300):
        body = text(rng.choice([0, 10, 400]))
        if d % 3 == 0:
            i, ws = rng.choice([x for x in items if len(x[1]) >= 8])
            copy = list(ws)
            for _ in range(rng.randint(0, len(ws) // 10)):
                copy[rng.randrange(len(copy))] = "edited"
            body[5:5] = copy
            expected.add((d, i))
        docs.append((d, " ".join(body).title() + "."))
    rows = dc.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, ", ".join(ws)) for i, ws in items], "item_id long, text string"),
        block_chars=3000,
    ).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert len(found) == len(rows)
    assert len(expected - found) <= 0.02 * len(expected)
    split = {d: dc.words(t) for d, t in docs}
    lengths = {i: [w.lower() for w in ws] for i, ws in items}
    for r in rows:  # every hit is real
        window = split[r.doc_id][r.first_word : r.first_word + r.n_words]
        assert r.edits == _slow_distance(window, lengths[r.item_id]) <= 0.2 * len(lengths[r.item_id])


def _copies(edit):
    """The share of copies found after `edit` has changed a fifth of the words, by item length."""
    rng = random.Random(6)
    shares = {}
    for m in (50, 100, 200):
        item = [f"w{rng.randrange(400)}" for _ in range(m)]
        index = dc.BenchmarkIndex([(1, " ".join(item))], 0.8)
        around = [f"v{i}" for i in range(30)]
        found = [index.find(" ".join(around + edit(rng, item, m // 5) + around)) for _ in range(25)]
        assert all(f[0][3] <= m // 5 for f in found if f)
        shares[m] = sum(map(bool, found)) / len(found)
    return shares


def _substituted(rng, item, edits):
    spots = set(rng.sample(range(len(item)), edits))
    return ["edited" if i in spots else w for i, w in enumerate(item)]


def test_substitutions_up_to_the_limit():
    assert _copies(_substituted) == {50: 1, 100: 1, 200: 1}


def _deleted(rng, item, edits):
    spots = set(rng.sample(range(len(item)), edits))
    return [w for i, w in enumerate(item) if i not in spots]


def _inserted(rng, item, edits):
    out = list(item)
    for _ in range(edits):
        out.insert(rng.randrange(1, len(out)), "added")
    return out


def test_missing_and_added_words_up_to_the_limit():
    assert _copies(_deleted) == {50: 1, 100: 1, 200: 1}
    assert _copies(_inserted) == {50: 1, 100: 1, 200: 1}


def test_closest_stretch():
    rng = random.Random(3)
    for _ in range(150):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, 12))] for _ in "ab")
        edits, start, size = dc.closest_stretch(item, text)
        every = [_slow_distance(item, text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)]
        if edits < len(item):
            assert edits == min(every) == _slow_distance(item, text[start : start + size])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b c"), (3, "x a b c"), (3, "x a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A b, c"), (1, "A b, c"), (2, None), (None, "x a"), (3, "..")], "item_id long, text string")
    got = dc.benchmark_passages(docs, items).collect()
    assert sorted((str(r.doc_id), r.item_id, r.edits) for r in got) == [("3", 1, 0), ("3", 1, 0), ("None", 1, 0)]
    assert dc.benchmark_passages(docs, items.limit(0)).collect() == []
    assert dc.benchmark_passages(docs.limit(0), items).collect() == []
