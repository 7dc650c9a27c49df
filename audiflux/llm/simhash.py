"""Near duplicates by SimHash fingerprints.

A text's fingerprint has 64 bits; a bit is set if it is set in more than
half of the hashes of the text's word shingles.  Two fingerprints link if
they differ in at most `max_bits` bits.

Links are found with an inverted index over byte positions.  Fingerprints
that differ in at most four bits agree in at least four of their eight
bytes, so every link meets in the index under some three positions and the
bytes there; twenty triples of positions are enough to hold one of any four
positions.  A pair that meets is tallied (how many positional bytes agree),
kept if the tally reaches the guaranteed minimum, and verified bit by bit.

Copies share one fingerprint and enter the index once.  Postings longer than
`posting_limit`, which arise from large groups of near copies, are not paired
up: there each fingerprint lists the codes within half the distance of it.
Fingerprints within the distance share such a code, and each is linked to
the smallest one at the code, so the groups stay exact."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiflux.llm.words import slices, utf8
from audiflux.operators.graph import connected_components
from audiflux.session import require_checkpoint_dir

_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions hold
    one of them: with the positions in three rings of groups, all triples
    inside a group and those with two positions in a group and one in the next."""
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def chosen(t):
        inside = sorted(group[p] for p in t)
        a = max(set(inside), key=inside.count)
        rest = [g for g in inside if g != a]
        return not rest or (len(rest) == 1 and rest[0] == (a + 1) % 3)

    return [t for t in combinations(range(8), 3) if chosen(t)]


TRIPLES = _position_triples()


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a text; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, _SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - shingle].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], _SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts)
    )
    # each of a word's eight byte lanes counts one bit of up to 255 hashes
    cuts = np.arange(0, len(hashes), 255)
    out = 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for lane in np.flatnonzero(2 * counts > len(hashes)).tolist():
            out |= 1 << (8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fp): one row for each row of `docs`; fp holds the 64 bits as a long."""

    def run(batches):
        for batch in slices(batches):
            fps = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def _links_in_long_postings(members: DataFrame, max_bits: int) -> DataFrame:
    """Two fingerprints are within `max_bits` bits if some code is within half of
    them, rounded down, of the one and within the rest of the other.  All that are
    near a code are linked to the smallest of those within the lower half."""
    half = max_bits // 2
    masks = [0]
    for k in range(1, max_bits - half + 1):
        masks += [sum(1 << b for b in c) for c in combinations(range(64), k)]
    near, close = np.array(masks, np.uint64), np.array([m.bit_count() <= half for m in masks])

    def run(batches):
        for batch in slices(batches, 64):
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            codes = (fps[:, None] ^ near[None, :]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(fps.view(np.int64), len(near))), pa.array(codes.ravel()), pa.array(np.tile(close, len(fps)))],
                ["fp", "code", "close"])

    codes = members.select("fp").distinct().mapInArrow(run, "fp long, code long, close boolean")
    least = codes.groupBy("code").agg(
        F.min(F.when(F.col("close"), F.col("fp"))).alias("a"), F.min("fp").alias("first"), F.max("fp").alias("last")
    ).where("a is not null and first != last")
    return codes.join(least, "code").where("fp != a").select("a", F.col("fp").alias("b"))


def links(classes: DataFrame, max_bits: int = 4, posting_limit: int = 2000) -> DataFrame:
    """(a, b): pairs of distinct fingerprints that connect all fingerprints
    within `max_bits` bits of each other.  `classes` has each fp once."""
    if not 0 < max_bits <= 4:
        raise ValueError("the index guarantees four shared bytes for one to four differing bits")
    masks = [sum(0xFF << (8 * p) for p in t) for t in TRIPLES]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    postings = classes.select(
        "fp",
        F.posexplode(F.array(*[F.expr(f"fp & {m}L") if m > -(1 << 63) else F.col("fp").bitwiseAND(m) for m in signed]))
        .alias("triple", "bytes"),
    )
    long = postings.groupBy("triple", "bytes").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > posting_limit)
    long = long.select("triple", "bytes").checkpoint()
    is_long = long.limit(1).count() > 0
    short = postings.join(long, ["triple", "bytes"], "left_anti") if is_long else postings
    x, y = short.alias("x"), short.alias("y")
    differ = "(x.fp ^ y.fp)"
    first = "CASE " + " ".join(f"WHEN {differ} & {m}L = 0 THEN {i}" for i, m in enumerate(signed)) + " END"
    tally = " + ".join(f"int({differ} & {(0xFF << (8 * p)) - (1 << 64) * (p == 7)}L = 0)" for p in range(8))
    pairs = x.join(
        y,
        F.expr(
            "x.triple = y.triple and x.bytes = y.bytes and x.fp < y.fp "
            f"and {tally} >= {8 - max_bits} and bit_count{differ} <= {max_bits} and {first} = x.triple"
        ),
    ).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    if not is_long:
        return pairs
    return pairs.union(_links_in_long_postings(postings.join(long, ["triple", "bytes"], "left_semi"), max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4, posting_limit: int = 2000) -> DataFrame:
    """(id_col, fingerprint as 16 hex digits, component_id), a row for each row of `docs`.

    component_id is the smallest id among all documents reachable over links,
    the document itself included.  Texts without words, null ones among them,
    have fingerprint zero and link like any other.  A row without an id has its
    fingerprint's component, which is null if no row there has an id."""
    require_checkpoint_dir(docs.sparkSession)
    fps = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    classes = fps.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    found = connected_components(links(classes, max_bits, posting_limit)).withColumnRenamed("node", "fp")
    linked = classes.join(found, "fp").select("fp", "first", "component").checkpoint()
    best = linked.groupBy("component").agg(F.min("first").alias("least"))
    moved = linked.join(best, "component").select("fp", "least")
    components = classes.join(moved, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    return fps.join(components, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` with one row of each group of near duplicates, the one with the
    smallest id.  Rows without an id all stay."""
    groups = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, **options)
    first = groups.where(F.col("component_id") == F.col(id_col)).select(id_col).distinct()
    same = Window.partitionBy(id_col).orderBy(text_col)
    kept = docs.join(first, id_col, "left_semi").withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    return kept.select(*docs.columns).union(docs.where(F.col(id_col).isNull()))
