"""Phrase scores against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from audiflux.llm import collocations as module
from audiflux.llm.collocations import collocations


def _expected(rows, max_words, min_count, merge, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, max_words + 1):
                f[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: c for p, c in counts.items() if " " in p and c >= min_count}
        kept = []
        for p, a in found.items():
            if any(f" {p} " in f" {q} " and q != p and 100 * c >= merge * a for q, c in found.items()):
                continue
            words = p.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((1000000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            kept.append((-score, -a, p.encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("max_words,merge,top", [(3, 50, 2000), (3, 100, 3), (4, 60, 40), (2, 50, 2000)])
def test_matches_plain_counts(spark, monkeypatch, max_words, merge, top, hot):
    if hot:  # most slots count as hot, and texts are combined a few at a time
        monkeypatch.setattr(module, "_hot_slots", lambda _, n: np.arange(n * module.SLOTS).reshape(n, -1) % 3 > 0)
        monkeypatch.setattr(module, "TEXTS", 7)
    draw = random.Random(max_words)
    words = ["a", "B", "c", "Äb", "new", "York", "new York city", "x y", "\x00", "in the end", ".", ", ", "\n", "\t", " "]
    rows = [(draw.choice(["en", "de", None, "und"]), " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 40])))) for _ in range(200)]
    rows += [("en", None), ("fr", ""), ("fr", "..."), ("long", "so it goes " * 30000)] + [("en", "one two three four")] * 12
    got = collocations(spark.createDataFrame(rows, "lang STRING, text STRING"), max_words, 4, merge, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, max_words, 4, merge, top)


def test_other_columns_and_no_rows(spark):
    rows = spark.createDataFrame([("en", "a b " * 20, 1, "x")], "lang STRING, text STRING, words INT, phrase STRING")
    assert [r.phrase for r in collocations(rows).collect()] == ["a b a", "b a b"]
    assert collocations(rows.where("words = 2")).count() == 0
