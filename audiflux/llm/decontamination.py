"""Benchmark passages inside documents, found by edit distance over words.

A random walk over a window of words (CGK embedding) copies each word once or
twice into a longer sequence, so that windows at a small edit distance get
sequences at a small Hamming distance.  Locality-sensitive hashing samples
positions of these sequences and is repeated with new walks, until a window
within the distance shares a sample with probability `recall`.  The walks of long
texts drift apart, so a long item is divided into segments that are hashed one by
one; a copy has to share a sample with any of them.  Around such a window, the
words are searched for the stretch with the fewest edits, of any length.

Hashed are only the windows that can lie in a copy: an edit spoils at most q runs
of q words, so a copy keeps a known number of the item's q-word runs.

The benchmark is sent to the tasks in blocks of bounded size; each block is
one pass over the documents."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.llm.words import mix, slices

_WORD = re.compile(r"\w+")
#: Most words of a segment, sampled positions in one hash, and the share of
#: positions at which the walks of a segment and of its near copy still agree.
_SEGMENT, _SAMPLED, _AGREE = 32, 2, 0.5


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _distances(a: list[int], b: list[int], free: bool) -> list[int]:
    """For each prefix of `b`, the edits between `a` and that prefix or, if
    `free`, the best ending of it; one bit per word of `a` (Myers)."""
    at: dict[int, int] = defaultdict(int)
    for i, w in enumerate(a):
        at[w] |= 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance, out = full, 0, len(a), []
    for w in b:
        same = at.get(w, 0)
        cross = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(cross | up)), up & cross
        distance += bool(right & top) - bool(left & top)
        out.append(distance)
        right, left = right << 1 | (not free), left << 1
        up, down = full & (left | ~(cross | right)), full & right & cross
    return out


def edit_distance(a: list[int], b: list[int]) -> int:
    """Insertions, deletions and substitutions of words that turn `a` into `b`."""
    return _distances(a, b, False)[-1] if a and b else len(a) + len(b)


def closest_stretch(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """(edits, first word, words) of the stretch of `text` with the fewest
    edits; of equal ones at one place, the one nearest the item's length."""
    ends = _distances(item, text, True)
    edits = min(ends)
    first = ends.index(edits)
    found = []
    for end in range(first + 1, min(first + edits + 1, len(ends)) + 1):
        if ends[end - 1] == edits:
            back = _distances(item[::-1], text[max(0, end - len(item) - edits) : end][::-1], False)
            found += [(abs(n - len(item)), end - n, n) for n, d in enumerate(back, 1) if d == edits]
    return edits, *min(found)[1:]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Stretches in ascending order, overlapping ones made one."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[np.r_[0, cuts + 1]].tolist(), ends[np.r_[cuts, len(ends) - 1]].tolist(), strict=True))


class BenchmarkIndex:
    """Everything a task needs to know about one block of items."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float = 0.999):
        split = [(i, words(t)) for i, t in items]
        split = [(i, w) for i, w in split if w]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
        self.items = [(i, [self.vocabulary[w] for w in ws]) for i, ws in split]
        self.edits = [math.floor((1 - similarity) * len(ws) + 1e-9) for _, ws in split]
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - _AGREE**_SAMPLED))
        self.hashes = [self._hash(self._segments(np.array(ws))) for _, ws in self.items]
        self.q = [min(3, math.ceil((len(w) - e) / (e + 1))) for (_, w), e in zip(self.items, self.edits, strict=True)]
        self.runs = {}
        for q in sorted(set(self.q)):
            owners = defaultdict(set)
            for n, (_, ws) in enumerate(self.items):
                if self.q[n] == q:
                    for run in self._grams(np.array(ws, np.int64), q).tolist():
                        owners[run].add(n)
            self.runs[q] = np.array(sorted(owners), np.int64), [sorted(owners[run]) for run in sorted(owners)]

    def _grams(self, ids: np.ndarray, q: int) -> np.ndarray:
        out = ids[: max(0, len(ids) - q + 1)].copy()
        for k in range(1, q):
            out = out * (len(self.vocabulary) + 1) + ids[k : len(out) + k]
        return out

    @staticmethod
    def _segments(ids: np.ndarray) -> np.ndarray:
        size = min(len(ids), _SEGMENT)
        starts = np.append(np.arange(0, len(ids) - size, size), len(ids) - size)
        return ids[starts[:, None] + np.arange(size)]

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        """repeats x windows: the hash of each window's sampled walk positions."""
        count, m = windows.shape
        padded = np.hstack([windows, np.zeros((count, 1), windows.dtype)]).astype(np.uint64)
        repeat = np.arange(self.repeats, dtype=np.uint64)[:, None]
        sampled = np.random.default_rng(m).integers(0, 2 * m, (self.repeats, _SAMPLED))
        at = np.zeros((self.repeats, count), np.int64)
        keys = np.zeros((self.repeats, count), np.uint64)
        for j in range(int(sampled.max()) + 1):
            word = padded[np.arange(count), at]
            taken = (sampled == j).any(axis=1)
            keys[taken] = mix(keys[taken] * np.uint64(31) + word[taken] + np.uint64(1))
            step = mix(word * np.uint64(0x9E3779B97F4A7C15) + repeat * np.uint64(1 << 20) + np.uint64(j)) & np.uint64(1)
            at = np.minimum(at + step.astype(np.int64), m)
        return keys

    def _shares_sample(self, n: int, ids: np.ndarray) -> bool:
        """Whether a window of `ids` and a segment of item `n` have a hash in common."""
        size = min(len(self.items[n][1]), _SEGMENT)
        windows = np.lib.stride_tricks.sliding_window_view(np.append(ids, np.zeros(size - 1, np.int64)), size)
        return any(
            np.isin(keys, own).any()
            for some in np.array_split(windows, len(windows) // 512 + 1)
            for keys, own in zip(self._hash(some), self.hashes[n], strict=True)
        )

    def find(self, text: str | None) -> list[tuple[int, int, int, int, float]]:
        """(item id, first word, words, edits, similarity) of the closest stretch for each item in the text."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words(text)], np.int64)
        places = defaultdict(list)
        for q, (runs, owners) in self.runs.items():
            grams = self._grams(ids, q)
            spot = np.minimum(np.searchsorted(runs, grams), len(runs) - 1)
            for p in np.flatnonzero(runs[spot] == grams):
                for n in owners[spot[p]]:
                    places[n].append(p)
        found = []
        for n, at in places.items():
            item, ws = self.items[n]
            m, allowed, q = len(ws), self.edits[n], self.q[n]
            need, longest = m - q + 1 - q * allowed, m + allowed
            at = np.array(at)
            left, right = at[: max(0, len(at) - need + 1)], at[need - 1 :] + q
            near = right - left <= longest
            best = None
            for start, end in _merged(np.maximum(right[near] - longest, 0), left[near] + longest):
                if not self._shares_sample(n, ids[start:end]):
                    continue
                edits, s, size = closest_stretch(ws, ids[start:end].tolist())
                if edits <= allowed and (best is None or edits < best[3]):
                    best = (item, start + s, size, edits, 1 - edits / m)
            if best:
                found.append(best)
        return found


def _indexes(benchmark: DataFrame, item_col: str, item_text_col: str, similarity: float, recall: float, block_chars: int):
    """An index for each block of about `block_chars` characters of items."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        yield BenchmarkIndex([(r.item, r.text) for r in own], similarity, recall)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
                       recall: float = 0.999, block_chars: int = 8_000_000) -> DataFrame:
    """(id_col, item_col, first_word, n_words, edits, similarity): a row for each
    document and benchmark item of which the document holds a near copy.

    Words are compared without case and punctuation.  similarity is one minus
    edits per word of the item.  Items without an id or words match nothing,
    and documents with null texts hold nothing; repeated rows repeat their result."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = None
    for index in _indexes(benchmark, item_col, item_text_col, similarity, recall, block_chars):

        def run(batches, index=index):
            for batch in slices(batches):
                hits = [
                    (i, *hit)
                    for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for hit in index.find(t)
                ]
                names = ["id", "item", "first_word", "n_words", "edits", "similarity"]
                types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                columns = list(zip(*hits, strict=True)) if hits else [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        part = rows.mapInArrow(
            run, f"id {kind}, item long, first_word long, n_words long, edits long, similarity double"
        )
        out = part if out is None else out.union(part)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", similarity: float = 0.8,
                        recall: float = 0.999, block_chars: int = 8_000_000) -> DataFrame:
    """The rows of `docs` that hold no near copy of a benchmark item, without moving any."""
    place = docs.columns.index(text_col)
    for index in _indexes(benchmark, item_col, item_text_col, similarity, recall, block_chars):

        def run(batches, index=index):
            for batch in slices(batches):
                yield batch.filter(pa.array([not index.find(t) for t in batch.column(place).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
