"""Removal of long passages that repeat across documents, by recompression.

Recompression shortens a word sequence in rounds.  A round names runs of
equal symbols, then names neighbouring pairs in which the first symbol's coin
shows heads and the second one's tails.  Names and coins are hashes of what
they stand for, so they are global: all tasks give equal passages the same
symbols without exchanging a dictionary, except near the passages' ends,
where the outside plays a part.  A symbol covers at most 2, 4, ... words.

So in every window of `window` words there is an inner zone in which the ends
of symbols depend on the window alone.  The window's anchor is the one of
these places with the smallest name, the name standing for the words from
one zone's edge to the other around it.  Documents that share a window share
its anchor's name.

Spark sorts all names across the cluster and goes on with those that occur in
several documents, which are few.  If all places with
such a name agree on the whole text of the windows they anchor, the smallest
document keeps it and the others lose it.  Where they disagree, at the ends of
passages and at edits, one document for each different text is looked up
window by window.  The result is exact up to collisions of 128-bit hashes."""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.llm.words import mix, slices, utf8
from audiflux.session import require_checkpoint_dir

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


class WordHashes(dict):
    """64-bit hashes of words, each distinct word hashed once while it is kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Spans:
    """Hashes of any span of a word sequence, from running sums."""

    def __init__(self, words: np.ndarray):
        up, self.down = _powers(1 << max(10, len(words).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def rounds_for(window: int) -> tuple[int, int]:
    """(rounds, reach): as many rounds as leave every window an inner zone
    that must hold the end of a symbol.  Whether a symbol ends at a place
    depends on no word farther from it than `reach`."""
    rounds, reach, before = 0, 0, 1
    while True:
        most = 2 * before
        further = reach + (most - 1 + before) + (most - 1)
        if window < 2 * further + most:
            return rounds, reach
        rounds, reach, before = rounds + 1, further, most


def symbol_ends(names: np.ndarray, rounds: int) -> np.ndarray:
    """Where symbols start after the given number of rounds."""
    starts, lengths = np.arange(len(names)), np.ones(len(names), np.int64)
    for k in range(1, rounds + 1):
        most = 1 << k
        heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        times = np.diff(heads, append=len(names))
        fits = (times > 1) & (times * lengths[heads] <= most)
        keep = ~np.repeat(fits, times)
        keep[heads] = True
        names, lengths = names.copy(), lengths.copy()
        names[heads[fits]] = mix(names[heads[fits]] * _U(31) + times[fits].astype(np.uint64))
        lengths[heads[fits]] *= times[fits]
        names, lengths, starts = names[keep], lengths[keep], starts[keep]
        coin = mix(names + _U(k)) & _U(1)
        first = np.flatnonzero((coin[:-1] == 0) & (coin[1:] == 1) & (lengths[:-1] + lengths[1:] <= most))
        names[first] = mix(names[first] * _U(_BASE) + names[first + 1])
        lengths[first] += lengths[first + 1]
        keep = np.ones(len(names), bool)
        keep[first + 1] = False
        names, lengths, starts = names[keep], lengths[keep], starts[keep]
    return starts


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, text, first, last) of each anchor: the hash of its surroundings,
    the hash of all windows it anchors, and the first and last of them."""
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    rounds, reach = rounds_for(window)
    spans = Spans(words)
    places = symbol_ends(words, rounds)
    places = places[(places >= reach) & (places <= len(words) - reach)]
    names = np.full(len(words) + 1, ~_U(0))
    names[places] = spans.hash(places - reach, places + reach) >> _U(1)
    zone = np.lib.stride_tricks.sliding_window_view(names[reach : len(words) - reach + 1], window - 2 * reach + 1)
    chosen = np.arange(len(zone)) + reach + zone.argmin(axis=1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    return names[chosen[first]].view(np.int64), spans.hash(first, last + window).view(np.int64), first, last


def _in_several(batches):
    """The rows of (name, id) order whose name has several ids.  A name at the
    edge of a batch may go on in the next one, so it is kept."""
    for batch in batches:
        if batch.num_rows:
            name, i = batch["name"].to_numpy(), batch["id"].to_numpy()
            heads = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
            times = np.diff(heads, append=len(name))
            several = i[heads] != i[heads + times - 1]
            several[[0, -1]] = True
            yield batch.filter(pa.array(np.repeat(several, times)))


def _join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], total: int) -> DataFrame:
    """`rows` joined with `counted`, which has one row and the number of rows, n,
    for each key.  A key with over a thousandth of all `total` rows is sent to
    where its rows are: there are under a thousand of them."""
    often = F.col("n") * 1000 > total
    hot = F.broadcast(counted.where(often).drop("n"))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(counted.where(~often).drop("n"), keys)
    return rows.join(hot, keys).unionByName(rest)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """(id_col, kept, n_words, n_removed): a row for each row of `docs`.

    A word is removed if a window that covers it also starts in a document
    with a smaller id; `kept` has the other words, joined by single spaces.
    Windows are judged on the input.  Null texts have no words.  Rows without
    an id lose nothing and cause no removal; rows with equal ids are judged
    one by one, and not against each other."""
    spark = docs.sparkSession
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/anchors-{uuid.uuid4().hex}"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"))
    texts = rows.where("id is not null")

    def find(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            for i, row, text in zip(batch.column(0), batch.column(1), utf8(batch.column(2)), strict=True):
                name, whole, first, last = anchors(hashes.of(text), window)
                if len(name):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name), pa.array(whole), pa.repeat(i, len(name)), pa.repeat(row, len(name)), pa.array(first << 16 | last - first)],
                        ["name", "whole", "id", "row", "windows"])

    def joined(batches):
        """One Arrow batch for each slice of documents instead of one for each document."""
        held, size = [], 0
        for batch in find(batches):
            held.append(batch)
            size += batch.num_rows
            if size > 20_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    schema = "name long, whole long, id long, row long, windows long"
    texts.mapInArrow(joined, schema).write.parquet(f"{folder}/all")  # read twice: to find the ranges, and to sort
    ordered = spark.read.schema(schema).parquet(f"{folder}/all").repartitionByRange("name", "id").sortWithinPartitions("name", "id")
    ordered.mapInArrow(_in_several, schema).write.parquet(f"{folder}/several")
    found = spark.read.schema(schema).parquet(f"{folder}/several")
    total = found.count()
    names = (
        found.groupBy("name")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"), F.min("whole").alias("a"), F.max("whole").alias("z"), F.count("id").alias("n"))
        .where("least < most").select("name", "least", (F.col("a") != F.col("z")).alias("differ"), "n").checkpoint()
    )
    shared = _join_counted(found, names, ["name"], total).where("differ or id > least").checkpoint()
    agreed = shared.where(~F.col("differ")).select("id", "row", "windows")

    differing = shared.where("differ").select("name", "whole", "id", "row", "windows")
    least = differing.groupBy("name", "whole").agg(F.min("id").alias("least"), F.count("id").alias("n")).checkpoint()
    judged = _join_counted(differing, least, ["name", "whole"], total).checkpoint()
    copies = judged.where("id > least").select("id", "row", "windows")
    single = judged.where("id = least").groupBy("id", "row").agg(F.collect_set(F.struct("windows", "name")).alias("open"))

    def each_window(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            for i, row, text, opened in zip(batch.column(0), batch.column(1), utf8(batch.column(2)), batch.column(3), strict=True):
                packed, name = opened.values.field(0).to_numpy(), opened.values.field(1).to_numpy()
                first, count = packed >> 16, (packed & 0xFFFF) + 1
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                spans = Spans(hashes.of(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(name, count)), pa.array(spans.hash(start, start + window).view(np.int64)),
                     pa.repeat(i, len(start)), pa.repeat(row, len(start)), pa.array(start << 16)],
                    ["name", "whole", "id", "row", "windows"])

    windows = texts.join(single, ["id", "row"]).select("id", "row", "text", "open").mapInArrow(
        each_window, schema)
    earliest = windows.groupBy("name", "whole").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    repeated = windows.join(earliest.select("name", "whole", "least"), ["name", "whole"]).where("id > least").select("id", "row", "windows")
    gone = agreed.union(copies).union(repeated).groupBy("id", "row").agg(F.collect_set("windows").alias("windows"))

    def cut(batches):
        for batch in slices(batches):
            kept, counts, removed = [], [], []
            for text, packed in zip(utf8(batch.column(1)), batch.column(2), strict=True):
                words = text.split()
                covered = np.zeros(len(words) + 1, np.int64)
                if packed.is_valid:
                    p = packed.values.to_numpy()
                    np.add.at(covered, p >> 16, 1)
                    np.add.at(covered, (p >> 16) + (p & 0xFFFF) + window, -1)
                stay = np.cumsum(covered)[:-1] == 0
                kept.append(b" ".join([words[k] for k in np.flatnonzero(stay)]) if packed.is_valid else b" ".join(words))
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "kept", "n_words", "n_removed"])

    spared = rows.where("id is null").select("id", "text", F.lit(None).cast("array<long>").alias("windows"))
    judged_rows = texts.join(gone, ["id", "row"], "left").select("id", "text", "windows").union(spared)
    return judged_rows.mapInArrow(cut, "id long, kept string, n_words long, n_removed long").withColumnRenamed("id", id_col)
