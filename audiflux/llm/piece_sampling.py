"""Sampled SentencePiece segmentations with a lossless way back.

Every way to cut a text into vocabulary pieces is a path through a lattice.
Going forward, each position gets the total weight of the paths that reach
it; going backward from the end, pieces are drawn in proportion to the
weight that comes through them.  This draws whole segmentations by their
probability.  The random numbers are a function of the seed, the row's key
and the place in the text, so a rerun or a lost executor changes nothing.

A piece weighs the inverse of its rank in the vocabulary, raised to
`sharpness`: the vocabulary lists pieces from frequent to rare, and word
frequencies fall about so.  A large sharpness tends to one segmentation.

Spaces become the mark that pieces carry for them, and one is put in front.
Characters without a piece, and a mark that stands in the text itself, are
spelled in byte pieces, so decoding returns every text exactly.  Pieces do
not reach across a space."""

from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.llm.words import mix, slices

_MARK = "▁"
_TOGETHER = 48  # as many characters and pieces of all parts are worked on at once; few parts have more
_STEP = 0x9E3779B97F4A7C15


class PieceTable:
    """The pieces of a SentencePiece model: their bytes, their weights, and a
    trie over their characters."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        import sentencepiece

        if not 0 <= sharpness <= 2.5:
            raise ValueError("sharpness must be from 0 to 2.5")
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.byte_ids = [0] * 256
        spelled, nodes, ends, size = [], {}, {}, np.ones(self.size + 1)
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                spelled.append(piece.replace(_MARK, " ").encode())
                node, size[i] = 0, len(piece)
                for c in piece:
                    node = nodes.setdefault((node << 21) + ord(c), len(nodes) + 1)
                ends[node] = i
        self.steps = np.array(sorted(nodes), np.int64)
        self.next = np.array([nodes[k] for k in self.steps.tolist()], np.int64)
        self.piece = np.full(len(nodes) + 1, -1, np.int64)
        self.piece[list(ends)] = list(ends.values())
        # a common factor for each character keeps products of weights within range
        self.weights = np.arange(1, self.size + 2, dtype=np.float64) ** -sharpness * (self.size ** (sharpness / 2)) ** size
        self.lengths = np.array([len(b) for b in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, last, piece) of every piece that stands in `chars`; none
        reaches `ends`, given for each place.  A character that is no piece is
        an edge of its own, with its code point after the vocabulary's ids."""
        found = []
        at, node, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 1
        while len(at):
            key = (node << 21) + chars[at + length - 1]
            spot = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[spot] == key
            if length == 1:
                single = np.zeros(len(chars), bool)
                single[at[on]] = self.piece[self.next[spot[on]]] >= 0
                rest = np.flatnonzero(~single)
                found.append((rest, rest, self.size + chars[rest]))
            at, node = at[on], self.next[spot[on]]
            whole = self.piece[node] >= 0
            found.append((at[whole], at[whole] + length - 1, self.piece[node[whole]]))
            more = at + length < ends[at]
            at, node, length = at[more], node[more], length + 1
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def decode(self, ids: np.ndarray) -> str:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return ""
        return self.spelled[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()[1:].decode()


class Lattices(dict):
    """The lattices of distinct parts of texts, built once each.

    All lattices share the same arrays: the edges that end at character n start
    at `first[n]`, likely ones first, and `upto` holds their cumulated shares.
    So edges are drawn for any number of places at once.  Lattices of about
    `limit` characters are kept."""

    def __init__(self, table: PieceTable, limit: int = 2_000_000):
        super().__init__()
        self.table, self.limit = table, limit
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.upto, self.last = np.zeros(0, np.float32), np.zeros(0, np.int64)
        self.back, self.out, self.first = (np.zeros(0, np.int32) for _ in range(3))
        self.size = {"upto": 0, "back": 0, "out": 0, "first": 0, "last": 0}

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        self[part] = at = len(self)
        return at

    def places(self, parts: list[str]) -> np.ndarray:
        """The last character of each part's lattice."""
        if self.size["first"] > self.limit:
            self._forget()
        at = np.array([self[p] for p in parts], np.int64)
        if self.new:
            self._learn()
        return self.last[at]

    def _learn(self) -> None:
        texts = [_MARK + p for p in self.new]
        lengths = np.array([len(t) for t in texts], np.int64)
        stops = np.cumsum(lengths)
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        first = np.repeat(stops - lengths, lengths)
        place = np.arange(len(chars)) - first
        plain = (chars == ord(_MARK)) & (place > 0)  # a mark of the text itself is spelled in bytes
        start, end, piece = self.table.edges(np.where(plain, (1 << 21) - 1, chars), np.repeat(stops, lengths))
        order = np.lexsort((start, end, place[end]))
        start, end, piece = start[order], end[order], piece[order]
        weight = self.table.weights[np.minimum(piece, self.table.size)]
        total, share = np.zeros(len(chars)), np.zeros(len(end))
        steps = np.searchsorted(place[end], np.arange(min(lengths.max(), _TOGETHER) + 1))
        for a, z in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            before = np.where(place[start[a:z]] > 0, total[start[a:z] - 1], 1.0)
            share[a:z] = before * weight[a:z]
            heads = np.flatnonzero(np.diff(end[a:z], prepend=-1))
            total[end[a + heads]] = np.add.reduceat(share[a:z], heads)
        late = steps[-1]
        share[:late] /= total[end[:late]]
        if late < len(end):
            by_end = late + np.lexsort((start[late:], end[late:]))
            before = np.where(place[start[by_end]] > 0, start[by_end] - 1, -1)
            known = np.log(total, out=np.zeros(len(chars)), where=total > 0)
            share[by_end] = _shares_in_turn(before, end[by_end], np.log(weight[by_end]), known)
        order = np.lexsort((-share, end))
        start, end, piece, share = start[order], end[order], piece[order], share[order]
        upto = np.cumsum(share)
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        upto -= np.repeat(upto[heads] - share[heads], np.diff(heads, append=len(end)))
        upto[np.append(heads[1:], len(end)) - 1] = 1
        nodes, edges = self.size["first"], self.size["upto"]
        self._store("upto", upto)
        self._store("back", np.where(place[start] > 0, nodes + start - 1, -1))
        self._store("out", np.where(piece == self.table.size + (1 << 21) - 1, self.table.size + ord(_MARK), piece))
        self._store("first", edges + heads)
        self._store("last", nodes + stops - 1)
        self.new = []

    def _store(self, name: str, values: np.ndarray) -> None:
        kept, used = getattr(self, name), self.size[name]
        need = used + len(values)
        if need > len(kept):
            kept = np.pad(kept, (0, max(need, 2 * len(kept)) - len(kept)))
            setattr(self, name, kept)
        kept[used:need] = values
        self.size[name] = need

    def draw(self, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge that ends at each of the characters `at`, for chances from 0 to below 1."""
        edge = self.first[at]
        over = np.flatnonzero(self.upto[edge] <= chance)
        while len(over):
            edge[over] += 1
            over = over[self.upto[edge[over]] <= chance[over]]
        return edge


    def draw_rest(self, at: int, state: np.ndarray, drawn: int) -> np.ndarray:
        """The pieces from the character `at` back to its lattice's start, of
        which `drawn` lie behind it already."""
        found = []
        while at >= 0:
            for chance in _chances(state, np.arange(drawn, drawn + 1000, dtype=np.uint64)):
                edge = self.first[at]
                while self.upto[edge] <= chance:
                    edge += 1
                found.append(self.out[edge])
                at = self.back[edge]
                if at < 0:
                    break
            drawn += 1000
        return np.array(found, np.int64)


def _shares_in_turn(before: np.ndarray, end: np.ndarray, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The share of each edge in the weight that reaches its end.  Edges are
    ordered by `end`, and start behind the character `before`, or at the start
    of a part if it is negative.  Weights and totals are logarithms, since long
    products leave the range of numbers; missing totals are filled in."""
    share = np.zeros(len(end))
    heads = np.flatnonzero(np.diff(end, prepend=-1))
    bounds = [*heads[::20_000].tolist(), len(end)]
    for a, z in zip(bounds[:-1], bounds[1:], strict=True):
        low = max(int(before[a:z].min()), 0)
        totals = total[low : end[z - 1] + 1].tolist()
        reach, edges = [], zip((before[a:z] - low).tolist(), (end[a:z] - low).tolist(), weight[a:z].tolist(), strict=True)
        for stop, group in groupby(edges, itemgetter(1)):
            values = [w + (totals[b] if b >= 0 else 0.0) for b, _, w in group]
            top = max(values)
            totals[stop] = top + math.log(sum([math.exp(v - top) for v in values]))
            reach += values
        total[low : end[z - 1] + 1] = totals
        share[a:z] = np.exp(np.array(reach) - total[end[a:z]])
    return share


def _chances(state: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1 for the given steps of random states."""
    return (mix(state + (step + np.uint64(1)) * np.uint64(_STEP)) >> np.uint64(12)).astype(np.float64) * 2.0**-52


def sample(texts: list[str], keys: np.ndarray, lattices: Lattices, seed: int = 0) -> list[np.ndarray]:
    """The ids of one sampled segmentation for each text."""
    parts = [t.split(" ") if t else [] for t in texts]
    counts = np.array([len(p) for p in parts], np.int64)
    at = lattices.places([p for ps in parts for p in ps])
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    state = mix(np.repeat(mix(keys.view(np.uint64) + np.uint64(seed)), counts) + place.view(np.uint64))
    active, steps = np.arange(len(at)), []
    drawn = np.zeros(len(at), np.int64)
    while len(active) and len(steps) < _TOGETHER:
        edge = lattices.draw(at, _chances(state, np.array([len(steps)], np.uint64)))
        steps.append((active, lattices.out[edge]))
        drawn[active] += 1
        at = lattices.back[edge]
        more = at >= 0
        active, at, state = active[more], at[more], state[more]
    rests = [lattices.draw_rest(a, state[k : k + 1], len(steps)) for k, a in enumerate(at.tolist())] if len(active) else []
    drawn[active] += np.array([len(x) for x in rests], np.int64)
    ends = np.cumsum(drawn)
    found = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    for k, (which, pieces) in enumerate(steps):
        found[ends[which] - 1 - k] = pieces
    for which, pieces in zip(active.tolist(), rests, strict=True):
        found[ends[which] - drawn[which] : ends[which] - len(steps)] = pieces[::-1]
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    found, cuts = _spell(found, cuts, lattices.table)
    return [found[a:z] for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def _spell(found: np.ndarray, cuts: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """`found` with byte pieces in place of characters without a piece, and the
    places of `cuts` in it."""
    odd = np.flatnonzero(found >= table.size)
    chars, which = np.unique(found[odd] - table.size, return_inverse=True)
    spelled = [[table.byte_ids[b] for b in chr(c).encode()] for c in chars.tolist()]
    lengths = np.ones(len(found), np.int64)
    lengths[odd] = np.array([len(x) for x in spelled], np.int64)[which]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.repeat(found, lengths)
    for k in range(4):
        longer = np.array([len(x) > k for x in spelled], bool)[which]
        out[starts[odd[longer]] + k] = np.array([x[k] if len(x) > k else 0 for x in spelled], np.int64)[which[longer]]
    return out, starts[cuts]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
           sharpness: float = 1.0) -> DataFrame:
    """(id_col, ids): a sampled segmentation of each row's text, drawn by the
    hash of the row's key.  A null or empty text has no ids, a null key draws
    like any other, and repeated rows repeat their ids."""

    def run(batches):
        lattices = Lattices(PieceTable(model_file, sharpness))
        for batch in slices(batches, 64):
            texts = batch.column(2).to_pylist()
            found = sample(texts, batch.column(1).to_numpy(zero_copy_only=False), lattices, seed)
            offsets = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id_col, ids_col, text): the text that each row's ids spell; none for null or empty ids."""

    def run(batches):
        table = PieceTable(model_file)
        for batch in slices(batches):
            texts = [table.decode(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, text string").withColumnsRenamed({"id": id_col, "ids": ids_col})
