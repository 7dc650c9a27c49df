"""Ready-made jobs: each applies one operator to a whole table of a folder
and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiflux.llm import (
    chat_format,
    collocations,
    conversation_repair,
    decontamination,
    language_id,
    licence_scan,
    ngram_scores,
    piece_sampling,
    repeated_passages,
    simhash,
    token_files,
    top_neighbours,
)
from audiflux.llm import personal_data as pii
from audiflux.llm.conversations import joined
from audiflux.session import require_checkpoint_dir
from audiflux.sources.tables import read_table


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by near-equal SimHash fingerprints."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document.  A third of the ids, by a checksum, is
    held out of the training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies of benchmark items inside documents."""
    return decontamination.benchmark_passages(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
        read_table(spark, tables_dir, "benchmark", ["item_id", "text"]),
    )


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_checksums(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and describe each document as
    read back.  Without a `folder`, the files go to a new one in the shared
    checkpoint folder."""
    folder = folder or f"{require_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return token_files.read_documents(token_files.write_tokens(docs, tokenizer_path("byte_bpe_50k.json"), folder))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows for every fiftieth embedding, by exact search."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return top_neighbours.top_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with a checksum of the text
    that its ids decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    decoded = piece_sampling.decode(piece_sampling.encode(docs, model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.crc32(F.encode("text", "utf-8")).alias("decoded_crc32"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a
    checksum of the spans found by pattern."""
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))

    def count(rank):
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["rank"] < 4)
    return found.select(
        "doc_id", *[count(r).alias(f"n_{k}") for r, k in enumerate(pii.KINDS)],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in every document."""
    return licence_scan.scan_licences(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more
    that an earlier document has."""
    kept = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of the corpus.  A tenth
    of the ids, by a checksum, is held out of the training."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = ngram_scores.score_texts(docs, ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's most strongly connected phrases of two and three words."""
    return collocations.collocations(read_table(spark, tables_dir, "documents", ["lang", "text"]))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """All conversations as formatted text, described by what can be read back from
    it: their turns, and the texts that a model is to learn."""
    read = chat_format.read_conversations(chat_format.format_conversations(conversations))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that mend it, and a
    checksum of the mended text."""
    repaired = conversation_repair.repair_conversations(rows, conversations)
    text = joined("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(text, 256)).drop("turns")
