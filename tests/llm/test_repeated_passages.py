"""Removal of repeated passages against a comparison of all windows, with
small vocabularies, long runs and periods that stress the anchors."""

import random

import pytest

from audiflux.llm import repeated_passages as rp


def _expected(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, ws in split:
        for s in range(len(ws) - window + 1):
            if i is not None:
                w = tuple(ws[s : s + window])
                first[w] = min(i, first.get(w, i))
    out = []
    for i, ws in split:
        gone = set()
        for s in range(len(ws) - window + 1):
            if i is not None and first[tuple(ws[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, b" ".join(w for k, w in enumerate(ws) if k not in gone).decode(), len(ws), len(gone)))
    return sorted(out, key=str)


def _rows(window):
    rng = random.Random(window)
    passages = []
    for _ in range(25):
        vocabulary = [f"w{k}" for k in range(rng.choice([1, 2, 3, 500]))]
        passage = rng.choices(vocabulary, k=rng.randint(window - 2, 4 * window))
        if rng.random() < 0.3:
            passage = (passage[: rng.randint(1, 12)] * 300)[: rng.randint(window, 6 * window)]
        passages.append(passage)
    rows = [(-1, None), (0, " \t"), (None, " ".join(passages[0])), (999, " ".join(passages[0])), (999, " ".join(passages[1]))]
    for i in range(1, 260):
        words = []
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(passages))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "edit"
            a = rng.randrange(len(part))
            words += rng.choices(["x", "y", "z"], k=rng.randint(0, 9)) + rng.choice([part, part[a:], part[:a]])
        rows.append((i * 7 % 260, rng.choice([" ", "\n", " "]).join(words)))
    return rows


@pytest.mark.parametrize("window", [50, 26, 5])
def test_against_all_windows(spark, window):
    rows = _rows(window)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as row")
    got = sorted(map(tuple, rp.remove_repeats(docs.repartition(6), window=window).collect()), key=str)
    expected = _expected(rows, window)
    assert got == expected
    assert sum(r[3] for r in got) > 1000


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
