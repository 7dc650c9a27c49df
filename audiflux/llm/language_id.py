"""Language identification with string kernels.

The kernel of two texts is the number of distinct byte n-grams of one to
`max_n` bytes that both hold (a blended spectrum of presence bits), divided
by the geometric mean of the two texts' own numbers.  Landmark texts of each
language stand for the training set (Nystroem): kernel ridge regression is
solved on the landmarks, one language against the rest.  Scoring is two
matrix products per batch: presence bits by landmarks, and the normalised
kernels by the languages' weights.  Only the `columns` n-grams that most training
texts hold count; equal margins go to the first language by name.

Fitting uses a bounded sample: at most `per_language` texts of each language
and `max_chars` characters each, picked by a hash of the document id.  All
texts are scored whole."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiflux.llm.words import slices, utf8

UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
#: Capitals become small letters; other ASCII characters only separate.
_FOLD = bytes(
    c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


@dataclass
class LanguageModel:
    languages: list[str]
    ngrams: list[np.ndarray]  # for n = 1, 2, ...: the n-grams that have a column, as little-endian numbers
    landmarks: np.ndarray  # columns x landmarks, presence bits over the landmarks' norms
    weights: np.ndarray  # landmarks + 1 x languages

    def columns(self) -> list[np.ndarray]:
        """For each n, the column of every possible n-gram; others share a last, unused one."""
        total, start, out = self.landmarks.shape[0], 0, []
        for n, grams in enumerate(self.ngrams, 1):
            table = np.full(1 << (8 * n), total, np.int16)
            table[grams] = np.arange(start, start + len(grams))
            start += len(grams)
            out.append(table)
        return out

    def margins(self, texts: list[bytes], columns: list[np.ndarray]) -> np.ndarray:
        bits = _presence(texts, columns, self.landmarks.shape[0])
        norm = np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))
        kernel = bits @ self.landmarks / norm
        return np.hstack([kernel, np.ones((len(texts), 1), np.float32)]) @ self.weights


def _codes(text: bytes, max_n: int) -> list[np.ndarray]:
    letters = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8).astype(np.uint32)
    out = [letters]
    for n in range(1, max_n):
        out.append(out[-1][:-1] | letters[n:] << np.uint32(8 * n))
    return out


def _presence(texts: list[bytes], columns: list[np.ndarray], width: int) -> np.ndarray:
    bits = np.zeros((len(texts), width + 1), np.float32)
    for row, text in zip(bits, texts, strict=True):
        for table, codes in zip(columns, _codes(text, len(columns)), strict=True):
            row[table[codes]] = 1
    return bits[:, :width]


def has_letters(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or (not text.isascii() and any(c.isalpha() for c in text.decode()))


def fit(texts: list[bytes], labels: list[str], landmarks_per_language: int = 32, max_n: int = 3,
        columns: int = 4096, ridge: float = 1e-3) -> LanguageModel:
    """Fit on texts in memory.  The n-grams with a column are those that most
    training texts hold; the first texts of each language are its landmarks."""
    languages = sorted(set(labels))
    found = []
    for n in range(max_n):
        grams = np.concatenate([np.unique(_codes(t, max_n)[n]) for t in texts])
        values, counts = np.unique(grams, return_counts=True)
        found.append((values, counts))
    order = np.argsort(-np.concatenate([c for _, c in found]), kind="stable")[:columns]
    which = np.concatenate([np.full(len(v), n) for n, (v, _) in enumerate(found)])[order]
    values = np.concatenate([v for v, _ in found])[order]
    model = LanguageModel(languages, [np.sort(values[which == n]) for n in range(max_n)],
                          np.zeros((len(order), 0), np.float32), np.zeros((1, len(languages)), np.float32))
    bits = _presence(texts, model.columns(), len(order))
    seen: dict[str, int] = {}
    picked = []
    for i, label in enumerate(labels):
        seen[label] = seen.get(label, 0) + 1
        if seen[label] <= landmarks_per_language:
            picked.append(i)
    own = np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))
    model.landmarks = np.ascontiguousarray((bits[picked] / own[picked]).T)
    kernel = np.hstack([bits @ model.landmarks / own, np.ones((len(texts), 1))]).astype(np.float64)
    between = np.zeros((len(picked) + 1,) * 2)
    between[:-1, :-1] = kernel[picked, :-1]
    between[-1, -1] = 1
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    left = kernel.T @ kernel + ridge * len(texts) * between + 1e-6 * np.eye(len(between))
    model.weights = np.linalg.solve(left, kernel.T @ target).astype(np.float32)
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 300, max_chars: int = 20_000, **options) -> LanguageModel | None:
    """Fit on a bounded sample of the labelled rows of `docs`: `per_language` rows of
    each language, of long texts the first `max_chars` characters.  None if there are
    none.  Rows without an id, a label or letters teach nothing."""
    shortened = F.substring(text_col, 1, max_chars).alias("text")
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), shortened).where(
        F.col("text").rlike(r"\p{L}") & F.col("id").isNotNull() & F.col("lang").isNotNull()
    )
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    ids = [r.id for r in chosen.select("id").distinct().collect()]
    sample = labelled.where(F.col("id").isin(ids)).orderBy(F.xxhash64("id"), "id", "lang", "text").collect() if ids else []
    return fit([r.text.encode() for r in sample], [r.lang for r in sample], **options) if sample else None


def _predict(model: LanguageModel | None, columns: list[np.ndarray], texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    known = [model is not None and has_letters(t) for t in texts]
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if any(known):
        margins = model.margins([t for t, k in zip(texts, known, strict=True) if k], columns)
        scores[known] = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
        for i, best in zip(np.flatnonzero(known), margins.argmax(axis=1), strict=True):
            names[i] = model.languages[best]
    return names, scores


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score): a row for each row of `docs`.

    The score is the winning margin brought to 0..1.  A text that is null or
    has no letters is `und` with score 0, and so is every text if `model` is None."""

    def run(batches):
        columns = model.columns() if model else []
        for batch in slices(batches, 64):
            names, scores = _predict(model, columns, utf8(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text has a language, without moving any."""
    place = docs.columns.index(text_col)

    def run(batches):
        columns = model.columns() if model else []
        for batch in slices(batches, 64):
            names, _ = _predict(model, columns, utf8(batch.column(place)))
            yield batch.filter(pa.array([n != UNKNOWN for n in names]))

    return docs.mapInArrow(run, docs.schema)
