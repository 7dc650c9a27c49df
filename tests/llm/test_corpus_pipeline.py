"""The corpus pipeline on planted documents (addresses are made up for the
test) and on the tables with nulls and repeated rows."""

import os
import random

import corpus_pipeline
from audiflux.llm import piece_sampling
from audiflux.llm.queries import tokenizer_path


def test_stages_take_effect(spark, tmp_dir):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "ba ke lo mi nu ter".split() for b in "son tal ru dim per".split()]
    texts = {i: " ".join(rng.choices(words, k=120)) for i in range(40)}
    item = " ".join(rng.choices(words, k=30))
    texts |= {50: texts[3], 51: texts[4] + " end", 52: "12 34", 53: None, 54: f"{texts[5][:200]} {item} {texts[6][:200]}",
              55: " ".join(rng.choices(words, k=50)) + " write to q7@example.org"}
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()] + [(7, texts[7], "aa", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    out = corpus_pipeline.run(spark, tmp_dir)
    got = {r.doc_id: r.text for r in piece_sampling.decode(out, tokenizer_path("piece_bpe_32k.model")).collect()}
    assert out.count() == len(got)
    assert got == {i: texts[i] for i in range(40)} | {55: texts[55].replace("q7@example.org", "<email>")}


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, odd_dir).checkpoint()
        assert kept.schema.names == docs.schema.names
        assert 0.5 * before.count() < kept.count() <= before.count()
    assert corpus_pipeline.STAGES[-1][1](spark, kept, odd_dir).count() == kept.count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).collect() == []
