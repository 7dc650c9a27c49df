"""Text scores from a bigram model in Elias-Fano tries.

A text's tokens are its words and one end; the end also stands before the
first word.  A token's probability mixes its share among the successors of
the token before it with its own share of all tokens.

The corpus is cut into chunks of whole documents, each with its own list of
words.  Chunks send their words, and then their word pairs, to shards that add
up the counts, and get answers in the order of their questions.  A shard holds
the pairs of its contexts as a trie; contexts with more than a shard's share
of all tokens are divided by successor.  Pairs with a word that no other chunk
has are known to the chunk.  So all that is gathered and moved follows the
corpus, and no task holds more than a chunk or a shard."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiflux.llm.words import mix, slices, utf8
from audiflux.session import require_checkpoint_dir

_END = 0  # the hash of the end; words hash to other values
_STEPS = 4096  # quantisation steps for each power of ten


class EliasFano:
    """A monotone sequence: the low bits of each value as they are, the high bits
    in unary, with a running count of zeros for each 64 bits."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        self.shift = max(0, (top // max(1, n)).bit_length() - 1)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if self.shift <= 8 * np.dtype(t).itemsize)
        self.low = (values & np.int64((1 << self.shift) - 1)).astype(kind)
        bits = np.ones((n + (top >> self.shift) + 1 + 63) // 64 * 64, bool)
        ends = np.searchsorted(values >> self.shift, np.arange((top >> self.shift) + 1), side="right")
        bits[ends + np.arange(len(ends))] = False
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.zeros = np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the k-th zero bit (from 0); -1 before the first."""
        block = np.minimum(np.searchsorted(self.zeros, k, side="right"), len(self.zeros) - 1)
        word = ~self.high[block]
        left = k - np.where(block > 0, self.zeros[block - 1], 0)
        at = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            above = left >= below
            left = np.where(above, left - below, left)
            at += np.where(above, width, 0)
            word = np.where(above, word >> np.uint64(width), word)
        return np.where(k < 0, -1, 64 * block + at)

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first value that is not below each x, and whether it equals x."""
        high = np.minimum(x >> self.shift, int(self.zeros[-1]) - 1)
        at, end = self._zero(high - 1) - high + 1, self._zero(high) - high
        low = (x & np.int64((1 << self.shift) - 1)).astype(np.int64)
        todo = np.flatnonzero(at < end)
        while len(todo):
            todo = todo[self.low[at[todo]] < low[todo]]
            at[todo] += 1
            todo = todo[at[todo] < end[todo]]
        inside = at < end
        found = inside.copy()
        found[inside] = self.low[at[inside]] == low[inside]
        return at, found & (x >> self.shift == high)


class PairTrie:
    """Successors of contexts.  The successors of a context follow those of the
    one before it in a single monotone sequence: each context's ids count from
    where the last one stopped.  That offset also makes up the pointers."""

    def __init__(self, context: np.ndarray, word: np.ndarray, probability: np.ndarray):
        """Pairs in ascending order of context and word."""
        heads = np.flatnonzero(np.diff(context, prepend=-1))
        widths = word[np.append(heads[1:], len(word)) - 1] + 1 if len(word) else word
        offsets = np.cumsum(widths) - widths
        self.contexts = EliasFano(context[heads])
        self.offsets = EliasFano(offsets)
        self._starts = np.append(offsets, offsets[-1] + widths[-1] if len(word) else 0)
        self.words = EliasFano(np.repeat(offsets, np.diff(heads, append=len(word))) + word)
        self.level = np.minimum(np.round(-np.log10(probability) * _STEPS), 65535).astype(np.uint16)

    def probability(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The quantised level of each pair; 65535 for pairs that are not there."""
        place, known = self.contexts.successor(context)
        place = np.where(known, place, 0)
        target = self._starts[place] + word
        known &= target < self._starts[place + 1]
        at, found = self.words.successor(np.where(known, target, 0))
        found &= known
        out = np.full(len(word), 65535, np.uint16)
        out[found] = self.level[at[found]]
        return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one of each distinct key in ascending order, and each key's
    number among them.  Keys that leave room for their places are sorted with
    them in one number, which is several times as fast."""
    size = len(keys).bit_length()
    if len(keys) and keys.dtype == np.int64 and int(keys.max()).bit_length() + size < 64:
        ordered = np.sort(keys << size | np.arange(len(keys)))
        order = ordered & ((1 << size) - 1)
        ordered >>= size
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _open(packed: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = zip(*(x.split(" ") for x in schema.split(", ")), strict=True)
    types = [{"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}[k] for k in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], list(names))


class _Words(dict):
    """Numbers the words of a chunk; number 0 is the end."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


_CHUNK = "chunk long, ids array<long>, trained array<boolean>, lengths binary, words binary, tokens binary"


def _cut_chunks(chunk_tokens: int):
    def run(batches):
        part, number = TaskContext.get().partitionId(), 0
        words, ids, trained, tokens, total = _Words(), [], [], [], 0

        def row():
            hashes = np.array([_END, *(xxhash.xxh64_intdigest(w) or 1 for w in words)], np.uint64)
            return _batch(_CHUNK, [((part << 32) + number, ids, trained, _pack(np.array([len(t) for t in tokens], np.int64)),
                                    _pack(hashes), _pack(np.concatenate(tokens)))])

        for batch in slices(batches):
            for i, train, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
                ids.append(i)
                trained.append(bool(train))
                tokens.append(np.array([*map(words.__getitem__, text.lower().split()), 0], np.uint32))
                total += len(tokens[-1])
                if total >= chunk_tokens:
                    yield row()
                    number += 1
                    words, ids, trained, tokens, total = _Words(), [], [], [], 0
        if ids:
            yield row()

    return run


class _Chunk:
    def __init__(self, row: dict):
        self.ids, self.trained = row["ids"], np.array(row["trained"], bool)
        self.lengths, self.words, self.tokens = _open(row["lengths"], np.int64), _open(row["words"], np.uint64), _open(row["tokens"], np.uint32)
        self.learn = np.repeat(self.trained, self.lengths)
        self.own = np.bincount(self.tokens[self.learn], minlength=len(self.words))

    def by_shard(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers in the order of their shard and hash, and where each shard's begin."""
        shard = (mix(self.words) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((self.words, shard))
        return order, np.searchsorted(shard[order], np.arange(shards + 1))

    def know(self, answers: list[dict], shards: int) -> None:
        """Take in each word's id and count in the whole training set."""
        order, _ = self.by_shard(shards)
        self.id, self.count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        answers = sorted(answers, key=lambda a: a["shard"])
        self.id[order] = np.concatenate([_open(a["ids"], np.int64) for a in answers])
        self.count[order] = np.concatenate([_open(a["counts"], np.int64) for a in answers])

    def pairs(self, shards: int, total: int):
        """The distinct pairs (context, word, own count), the pair of each token,
        the order in which pairs are asked, and where each shard's begin."""
        before = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)
        size = len(self.words)
        keys = before * size + self.tokens
        first, which = _distinct(keys)
        keys = keys[first]
        own = np.bincount(which[self.learn], minlength=len(keys))
        context, word = keys // size, keys % size
        ask = np.flatnonzero((self.count[context] > self.own[context]) & (self.count[word] > self.own[word]))
        c, w = self.id[context[ask]], self.id[word[ask]]
        split = self.count[context[ask]] * shards // max(1, total) + 1
        shard = ((mix(c.view(np.uint64)) + mix(w.view(np.uint64)) % split.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((w, c, shard))
        return context, word, own, which, ask[order], np.searchsorted(shard[order], np.arange(shards + 1))


def score_texts(docs: DataFrame, train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                weight: float = 0.3, prior: float = 5.0, chunk_tokens: int = 1_500_000) -> DataFrame:
    """(id_col, trained, n_tokens, n_known, train_tokens, base_score, score): a row for each row of `docs`.

    Rows where `train` holds (by default all) are learned from.  base_score adds
    up log10 of each token's own share, (count + 0.1) / (N + 0.1 (V + 1)); score
    also uses the token before: a token's share among its successors counts for up
    to `weight`, half of that once it occurred `prior` times.  n_known counts tokens seen in training.
    Words are compared without the case of A to Z; null texts have only an end."""
    spark = docs.sparkSession
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/ngrams-{uuid.uuid4().hex}"
    flag = F.lit(True) if train is None else F.coalesce(train, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), flag.alias("trained"), F.col(text_col).alias("text"))
    rows.mapInArrow(_cut_chunks(chunk_tokens), _CHUNK).write.parquet(folder)
    chunks = spark.read.schema(_CHUNK).parquet(folder)
    shards = 2 * max(1, chunks.count())

    asked = "shard long, chunk long, keys binary, counts binary"

    def ask_words(batches):
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                order, cuts = chunk.by_shard(shards)
                yield _batch(asked, [(s, row["chunk"], _pack(chunk.words[order[a:z]]), _pack(chunk.own[order[a:z]]))
                                     for s, (a, z) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))])

    counted = "chunk long, shard long, ids binary, counts binary, n_words long, n_tokens long"

    def count_words(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [_open(r["keys"], np.uint64) for r in rows]
        first, which = _distinct(np.concatenate(keys))
        counts = np.bincount(which, np.concatenate([_open(r["counts"], np.int64) for r in rows]), len(first)).astype(np.int64)
        out, at = [], 0
        for r, k in zip(rows, keys, strict=True):
            mine = which[at : at + len(k)]
            totals = (int((counts > 0).sum()), int(counts.sum())) if at == 0 and r is rows[0] else (0, 0)
            out.append((r["chunk"], r["shard"], _pack(mine * shards + r["shard"]), _pack(counts[mine]), *totals))
            at += len(k)
        return pa.Table.from_batches([_batch(counted, out)])

    vocabulary = chunks.mapInArrow(ask_words, asked).groupBy("shard").applyInArrow(count_words, counted).checkpoint()
    distinct, total = (x or 0 for x in vocabulary.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    known = chunks.join(vocabulary.groupBy("chunk").agg(F.collect_list(F.struct("shard", "ids", "counts")).alias("answers")), "chunk")

    questions = "shard long, chunk long, contexts binary, words binary, counts binary, context_counts binary"

    def ask_pairs(batches):
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                chunk.know(row["answers"], shards)
                context, word, own, _, order, cuts = chunk.pairs(shards, total)
                found = []
                for s, (a, z) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                    if z > a:
                        o = order[a:z]
                        c = chunk.id[context[o]]
                        found.append((s, row["chunk"], _pack(np.diff(c, prepend=0)), _pack(chunk.id[word[o]].astype(np.uint32 if chunk.id.max() < 1 << 32 else np.uint64)),
                                      _pack(own[o].astype(np.uint32)), _pack(chunk.count[context[o]])))
                if found:
                    yield _batch(questions, found)

    answered = "chunk long, shard long, levels binary"

    def look_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        contexts = [np.cumsum(_open(r["contexts"], np.int64)) for r in rows]
        words = [_open(r["words"], np.uint32 if len(zstandard.decompress(r["words"])) == 4 * len(c) else np.uint64).astype(np.int64)
                 for r, c in zip(rows, contexts, strict=True)]
        c, w = np.concatenate(contexts), np.concatenate(words)
        _, context = _distinct(c)  # small numbers sort faster
        first, which = _distinct(context * (int(w.max()) + 1) + w)
        counts = np.bincount(which, np.concatenate([_open(r["counts"], np.uint32) for r in rows]), len(first))
        seen = counts > 0
        first = first[seen]
        share = weight * counts[seen] / (np.concatenate([_open(r["context_counts"], np.int64) for r in rows])[first] + prior)
        trie = PairTrie(c[first], w[first], share)
        return pa.Table.from_batches([_batch(answered, [
            (r["chunk"], r["shard"], _pack(trie.probability(a, b))) for r, a, b in zip(rows, contexts, words, strict=True)])])

    levels = known.mapInArrow(ask_pairs, questions).groupBy("shard").applyInArrow(look_up, answered)
    levels = levels.groupBy("chunk").agg(F.collect_list(F.struct("shard", "levels")).alias("pairs"))

    def score(batches):
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                chunk.know(row["answers"], shards)
                context, word, own, which, order, _ = chunk.pairs(shards, total)
                seen = chunk.count[context]
                share = weight * own / (seen + prior)
                if len(order):
                    level = np.concatenate([_open(p["levels"], np.uint16) for p in sorted(row["pairs"], key=lambda p: p["shard"])])
                    share[order] = np.where(level == 65535, 0.0, 10.0 ** (-level.astype(np.float64) / _STEPS))
                alone = (chunk.count + 0.1) / (total + 0.1 * (distinct + 1))
                mixed = np.log10(share + (1 - weight * seen / (seen + prior)) * alone[word])
                starts = np.cumsum(chunk.lengths) - chunk.lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(chunk.trained), pa.array(chunk.lengths),
                    pa.array(np.add.reduceat((chunk.count > 0)[chunk.tokens].astype(np.int64), starts)), pa.array(np.full(len(starts), total)),
                    pa.array(np.add.reduceat(np.log10(alone)[chunk.tokens], starts)), pa.array(np.add.reduceat(mixed[which], starts)),
                ], ["id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    out = known.join(levels, "chunk", "left").mapInArrow(
        score, "id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumnRenamed("id", id_col)
