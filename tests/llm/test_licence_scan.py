"""Licence scan against the Dice coefficient of every passage and template."""

import os
import random
import re
import subprocess
import sys
import zipfile
from functools import cache
from pathlib import Path

from audiflux.llm import licence_templates
from audiflux.llm.licence_scan import scan_licences
from audiflux.llm.licence_templates import TEMPLATES


@cache
def _words(text):
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


@cache
def _bigrams(text):
    words = _words(text)
    return frozenset(zip(words, words[1:], strict=False))


def _stretches(text, template):
    """Dense stretches, found with a plain loop."""
    words, size = _words(text), len(_words(template)) - 1
    wanted = _bigrams(template)
    need = len(wanted) * 0.8 / 1.2 - 1e-9
    if len(wanted & _bigrams(text)) < need:
        return []
    out, start, end, hits, total, peak = [], 0, 0, 0, 0.0, 0.0
    for i, pair in enumerate([*zip(words, words[1:], strict=False), None]):
        shared = pair in wanted
        fallen = not shared and (total - 0.8 < 0 or total - 0.8 < peak - len(wanted) * (2 - 2 * 0.8))
        if pair is None or hits >= size or fallen:
            if hits >= need:
                out.append(" ".join(words[start : end + 1]))
            hits, total, peak = 0, 0.0, 0.0
        if shared:
            start = start if hits else i
            hits, total = hits + 1, total + (2 - 0.8)
            if total >= peak:
                peak, end = total, i + 1
        elif hits:
            total -= 0.8
    return out


def _expected(rows):
    best = {}
    for d, text in rows:
        dense = {p for _, template in TEMPLATES for p in _stretches(text or "", template)}
        for passage in {*re.split(r"\n", text or ""), *re.split(r"\r?\n\s*\n", text or ""), text or "", *dense}:
            a = _bigrams(passage)
            for name, template in TEMPLATES:
                b = _bigrams(template)
                if 3 * min(len(a), len(b)) < 1.99 * max(len(a), len(b)):  # too unlike in size for 0.8
                    continue
                dice = 2 * len(a & b) / (len(a) + len(b))
                x, y = sorted((len(_words(passage)), len(_words(template))))
                if dice >= 0.8 and y <= 1.5 * x:
                    best.setdefault((d, name), {}).setdefault(a, []).append(dice)
    return sorted(((d, n, round(max(map(max, p.values())), 6), len(p)) for (d, n), p in best.items()), key=str)


def test_against_all_templates(spark):
    rng = random.Random(1)
    rows = [(-1, None), (-2, ""), (-3, "mit"), (None, "Released under the MIT License."), (7, "x\n" * 20_000)]
    for d in range(400):
        name, template = rng.choice(TEMPLATES)
        words = template.split(" ")
        for _ in range(rng.randrange(1 + len(words) // 4)):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "Words", "the\n"])
        body = ["Some text that stands around.", " ".join(words).upper() if d % 2 else " ".join(words), "More of it."]
        rows.append((d // 2, rng.choice(["\n", "\n\n", " "]).join(body)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as size", "2 as template")
    got = sorted(((r.doc_id, r.licence, round(r.similarity, 6), r.passages) for r in scan_licences(docs).collect()), key=str)
    assert got == _expected(rows)
    assert len(got) > 100
    assert scan_licences(docs.limit(0)).collect() == []


def test_licences_inside_documents(spark):
    texts = dict(TEMPLATES[::-1]) | {n: t for n, t in TEMPLATES if len(t) > 400}
    code = "\n".join(f"value{i} = compute{i}(left{i}, right{i})" for i in range(60))
    rows = [(n, t.replace(". ", ".\n\n") + "\n\n" + code) for n, t in texts.items() if len(t) > 400]
    rows += [("notice", "We wrote this tool for our own use and it is released under the MIT License, so take it and share it with others.")]
    found = {(r.doc_id, r.licence) for r in scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {("notice", "MIT")} | {(n, n) for n, _ in rows[:-1]} <= found
    assert {"MIT", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= {n for n, _ in rows}


def test_templates_are_complete_in_a_zip(tmp_dir):
    package = Path(licence_templates.__file__).parents[2]
    with zipfile.ZipFile(f"{tmp_dir}/library.zip", "w") as z:
        for f in (package / "audiflux").rglob("*"):
            if f.suffix in (".py", ".txt"):
                z.write(f, f.relative_to(package))
    code = "from audiflux.llm.licence_templates import TEMPLATES; print(len(TEMPLATES))"
    done = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": f"{tmp_dir}/library.zip"}, cwd=tmp_dir, capture_output=True, text=True, check=True)
    assert int(done.stdout) == len(licence_templates.TEMPLATES) >= 28
