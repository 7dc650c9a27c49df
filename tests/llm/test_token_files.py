"""Token files: exact ids against whole-text encoding, and the answers of
the wavelet matrix against plain arrays."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from audiflux.llm import token_files as tf

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_wavelet_matrix():
    rng = np.random.default_rng(0)
    for ids in (rng.integers(0, 70, 3000), rng.integers(0, 100_000, 1500), np.zeros(5, int), np.array([7]), np.array([], int)):
        m = tf.WaveletMatrix.build(ids)
        assert m.tokens().tolist() == ids.tolist()
        for i in range(0, len(ids), 97):
            assert m.access(i) == ids[i]
            assert m.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
            assert m.locate(int(ids[i]), m.count(int(ids[i]), i)) == i
        assert m.count(10**6) == 0


def test_documents_read_back(spark, tmp_dir):
    rows = [(5, "some text here"), (3, None), (None, "no id"), (9, ""), (5, "other text"), (-2, "é " * 5000)]
    rows += [(100 + i, f"text {i} " * (i % 7)) for i in range(200)]
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "it's", "'ll", "a", "Bc", "12", "été", "!!", "<|endoftext|>", "漢字", "😀", " x"]
    rows += [(1000 + i, "".join(draw.choices(parts, k=draw.randint(0, 25)))) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    read = tf.read_documents(tf.write_tokens(docs, FILE, tmp_dir, file_tokens=300))
    assert read.rdd.getNumPartitions() == len(os.listdir(tmp_dir))
    got = read.collect()
    whole, start, expected = Tokenizer.from_file(FILE), 0, []
    for d, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((d, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    assert len(os.listdir(tmp_dir)) > 1
    assert tf.read_documents(tf.write_tokens(docs.limit(0), FILE, tmp_dir)).collect() == []
