"""Personal data: spans against Python's regular expressions, disclosing
terms in a small corpus, and texts after removal.  All addresses and numbers
are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from audiflux.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _good(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), r, m.end()) for r, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if _good(k, m[0])]
    return sorted(found)


def _rows():
    rng = random.Random(1)
    parts = ["a@b.cd", "@", "x_y", ".", "..", "-", "+", " ", "  ", "1", "10", "255", "256", "0001", "4111111111111111", "4111 1111-1111 1111",
             "+1 (017) 555-7713", "1.2.3.4", "192.168.0.1", "é", "😀", "(", ")", "\n", "%", "com", "a@b.c@d.e"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(3000)]
    rows += [(5000, None), (5001, ""), (None, "a@b.cd"), (5002, "1" * 4000), (5003, "a" * 4000 + "@"), (5004, "9.9.9.9 " * 2000)]
    return rows + [(5005, "x@" + "y." * 2000 + "z"), (5005, "1.1.1.1"), (5006, "1-2 " * 1000)]


def test_spans_by_pattern(spark):
    rows = _rows()
    got = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1)), support=10**6)
    found = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in got.collect()), key=str)
    assert found == sorted(((i, _expected(t)) for i, t in rows), key=str)


def _corpus():
    rng = random.Random(2)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=60)
        if i % 20 == 0:
            text[30:30] = ["Quintilla", "writes", "from", "q7@example.org"]
        rows.append((i, " ".join(text)))
    return rows


def test_terms_that_disclose(spark):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    spans = {r.doc_id: [s for s in r.spans if s["rank"] == 4] for r in pii.find_personal_data(docs).collect()}
    for i, text in rows:
        terms = {text[s["start"] : s["end"]] for s in spans[i]}
        assert terms == ({"Quintilla", "writes", "from"} if i % 20 == 0 else set())
    clean = {r.doc_id: r.text for r in pii.remove_personal_data(docs).collect()}
    for i, text in rows:
        assert clean[i] == text.replace("Quintilla writes from q7@example.org", "   <email>")


def test_disclosing_terms_go_everywhere(spark):
    far = " ".join(f"filler{chr(97 + i)}" for i in range(20))
    rows = [(i, text.replace("from q7@", f"from {far} q7@") if i == 40 else text) for i, text in _corpus()]
    rows += [(1000, f"q7@example.org {far} {far} QUINTILLA, é😀 quintilla"), (1001, "Only Quintilla, no address")]
    clean = {r.doc_id: r.text for r in pii.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not [i for i, text in clean.items() if "quintilla" in text.lower()]
    assert clean[1000] == f"<email> {far} {far} , é😀 "
    assert clean[1001] == "Only , no address"


def test_terms_far_from_their_entity(spark):
    rows = [(i, text.replace("Quintilla", "").replace("wordaa", "")) for i, text in _corpus()]
    rows = [(i, f"Quintilla {text}" if i % 20 == 0 else text) for i, text in rows]
    clean = pii.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not [r.doc_id for r in clean if "Quintilla" in r.text]


def test_copies_hide_no_terms(spark):
    rows = _corpus()
    rows += [(1000 + i, rows[20][1]) for i in range(600)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    named = {r.doc_id for r in found.collect() if any(s["rank"] == 4 for s in r.spans)}
    assert named == {i for i, text in rows if "Quintilla" in text}


def test_removal_keeps_rows(spark):
    rows = [(1, None), (None, "call +1 (017) 555-7713 é"), (2, "a@b.cd 1.2.3.4"), (2, "a@b.cd 1.2.3.4"), (3, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, pii.remove_personal_data(docs).collect()), key=str)
    assert got == sorted([(1, None), (None, "call <phone> é"), (2, "<email> <ip>"), (2, "<email> <ip>"), (3, "clean")], key=str)
    assert pii.remove_personal_data(docs.limit(0)).collect() == []


def test_columns_of_any_name(spark):
    names = ["id", "text", "doc", "personal", "_id", "_hash", "spans", "a.b"]
    docs = spark.createDataFrame([(1, "to a@b.cd", *"uvwxyz"), (2, None, *"uvwxyz")], "id long, " + ", ".join(f"`{n}` string" for n in names[1:]))
    clean = pii.remove_personal_data(docs, "id")
    assert clean.columns == names
    assert sorted(map(tuple, clean.collect())) == [(1, "to <email>", *"uvwxyz"), (2, None, *"uvwxyz")]
