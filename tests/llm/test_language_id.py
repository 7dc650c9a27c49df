"""Language identification: held-out accuracy and odd texts."""

import random

from audiflux.llm import language_id, queries

_SYLLABLES = {"aa": "ka ro mi tu ne".split(), "bb": "sch eit ung ver ö".split(), "cc": "ção que ré oi lle".split()}


def _docs(spark, count, seed):
    """Made-up languages for the test: words of each language's own syllables."""
    rng = random.Random(seed)
    rows = []
    for d in range(count):
        lang = rng.choice(sorted(_SYLLABLES))
        text = " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))
        rows.append((d, text, lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_accuracy_on_unseen_texts(spark):
    model = language_id.train(_docs(spark, 150, 1), per_language=40, landmarks_per_language=8)
    new = _docs(spark, 200, 2)
    got = language_id.identify(new, model).join(new, "doc_id").collect()
    assert len(got) == 200
    assert sum(r.lang_pred == r.lang for r in got) >= 195
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts(spark):
    model = language_id.train(_docs(spark, 60, 1))
    odd = [(1, None), (2, ""), (3, "12 &&& !!"), (None, "karo"), (5, "K"), (5, "K"), (6, "каро"), (7, "karomi " * 300_000)]
    got = language_id.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert len(got) == len(odd)
    assert {r.doc_id: r.lang_pred == "und" for r in got} == {1: True, 2: True, 3: True, None: False, 5: False, 6: False, 7: False}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "karo", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model is None
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und", "und"]
    assert language_id.identify(docs.limit(0), model).collect() == []


def test_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = queries.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.lang]
    assert len(got) == 1000 and len(held) > 200
    assert sum(r.lang_pred == r.lang for r in held) >= 0.98 * len(held)


def test_long_texts_teach(spark):
    rows = [(i, word * 9000, word) for i, word in enumerate(["karo mi ", "tesul en "] * 10)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["karo mi ", "tesul en "]
