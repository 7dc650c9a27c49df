"""Sampled segmentations: exact round trips, repeatable draws, and draws in
proportion to the weights of whole segmentations."""

import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from audiflux.llm import piece_sampling as ps

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip(spark):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "▁", "word", "étés", "漢字", "😀", "<0x41>", "<s>", "12", "!!", "x" * 70, "\u0000", " "]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(500)]
    rows += [(None, " no id"), (7, None), (7, ""), (7, " "), (8, "long " * 100_000), (8, "long " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    encoded = ps.encode(docs.withColumn("ids", docs.text), MODEL)
    got = ps.decode(encoded, MODEL).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    again = ps.encode(docs.repartition(3), MODEL).collect()
    assert sorted(((r.doc_id, r.ids) for r in again), key=str) == sorted(((r.doc_id, r.ids) for r in got), key=str)
    other = ps.encode(docs, MODEL, seed=1).collect()
    assert sorted(((r.doc_id, r.ids) for r in again), key=str) != sorted(((r.doc_id, r.ids) for r in other), key=str)
    assert ps.encode(docs.limit(0), MODEL).collect() == []


def test_segmentations_are_drawn_by_weight():
    table = ps.PieceTable(MODEL, sharpness=0.3)
    word = "▁than"
    model = SentencePieceProcessor(model_file=MODEL)
    expected = {}

    def cut(at, weight, ids):
        if at == len(word):
            expected[ids] = weight
        for end in range(at + 1, len(word) + 1):
            i = model.piece_to_id(word[at:end])
            if i != model.unk_id():
                cut(end, weight * (i + 1) ** -0.3, (*ids, i))

    cut(0, 1.0, ())
    draws = 40_000
    found = ps.sample(["than"] * draws, np.arange(draws), ps.Lattices(table))
    counts = Counter(tuple(f.tolist()) for f in found)
    assert set(counts) <= set(expected) and len(expected) > 5
    for ids, weight in expected.items():
        share = weight / sum(expected.values())
        assert abs(counts[ids] / draws - share) < 5 * (share / draws) ** 0.5 + 1e-4


def test_pieces_are_drawn_by_weight_anywhere_in_a_long_run():
    """After 200 characters that can only be spelled one by one, "than" is cut as in a short run."""
    table = ps.PieceTable(MODEL, sharpness=0.3)
    draws, odd = 20_000, "\u16a0"
    shares = []
    for before in (1, 200):
        found = ps.sample([odd * before + "than" + odd * 60] * draws, np.arange(draws), ps.Lattices(table))
        edge = 1 + 3 * before
        assert all(table.decode(f) == odd * before + "than" + odd * 60 for f in found[:50])
        shares.append(Counter(tuple(f[edge : len(f) - 180].tolist()) for f in found))
    assert len(shares[0]) > 3
    for ids in shares[0] | shares[1]:
        a, b = shares[0][ids] / draws, shares[1][ids] / draws
        assert abs(a - b) < 5 * (2 * max(a, b) / draws) ** 0.5 + 1e-4


def test_long_runs_without_spaces(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(["\u6f22", "the", "ing", "x", "\u2581", "\n"], k=n))) for i, n in enumerate([47, 48, 49, 50, 500, 100_000])]
    got = ps.decode(ps.encode(spark.createDataFrame(rows, "doc_id long, text string"), MODEL), MODEL)
    assert sorted((r.doc_id, r.text) for r in got.collect()) == rows
