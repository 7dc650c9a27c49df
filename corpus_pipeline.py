"""From raw documents to token ids for language-model training.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, with the
columns of `docs`; the last one returns token ids.  A stage's result is written
as Parquet and read again as the next stage's documents, so a lost executor
costs at most the stage at work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.llm import decontamination, language_id, personal_data, piece_sampling, simhash
from audiflux.llm.queries import tokenizer_path
from audiflux.session import require_checkpoint_dir
from audiflux.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; texts without one, such as empty texts or bare
    numbers, are rejected."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced; n_chars follows the text."""
    clean = personal_data.remove_personal_data(docs)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids): a sampled segmentation of every text, from which it can be decoded."""
    return piece_sampling.encode(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", remove_personal_data),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder of tables."""
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
