"""Similar pairs by MinHash and locality-sensitive hashing.

Each item's signature is the per-hash minimum of seeded xxhash64 values of
its elements; the minima combine map-side, so a huge set costs one row per
map task.  Signatures are cut into bands; items agreeing on a whole band
become candidates (pairs with Jaccard J agree on a band of r rows with
probability J**r).  Candidates are then verified exactly by joining their
element sets, so the reported Jaccard carries no estimation error; only
recall is probabilistic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs
from audiflux.session import require_checkpoint_dir


def minhash_candidates(sets: DataFrame, bands: int, rows: int, seed: int = 17) -> DataFrame:
    """Candidate pairs (a < b) of items agreeing on at least one band.
    `sets` holds distinct (item, elem) rows."""
    k = bands * rows
    sig = sets.groupBy("item").agg(
        *[F.min(F.xxhash64(F.col("elem"), F.lit(seed * 100_003 + i))).alias(f"h{i}") for i in range(k)]
    )
    band_keys = sig.select(
        "item",
        F.explode(F.array(*[
            F.struct(F.lit(j).alias("band"), F.xxhash64(*[F.col(f"h{j * rows + r}") for r in range(rows)]).alias("key"))
            for j in range(bands)
        ])).alias("bk"),
    ).select("item", "bk.band", "bk.key")
    a, b = band_keys.alias("a"), band_keys.alias("b")
    return (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
               & (F.col("a.item") < F.col("b.item")))
        .select(F.col("a.item").alias("a"), F.col("b.item").alias("b"))
        .distinct()
    )


def exact_jaccard(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of candidate pairs (a, b).  Each pair is
    checked from its smaller set's side, so the work per pair is the
    smaller set's size."""
    sizes = sets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    na = sizes.select(F.col("item").alias("a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("item").alias("b"), F.col("n").alias("nb"))
    sized = candidates.join(na, "a").join(nb, "b")
    small_first = F.col("na") <= F.col("nb")
    oriented = sized.select(
        "a", "b", "na", "nb",
        F.when(small_first, F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(small_first, F.col("b")).otherwise(F.col("a")).alias("y"),
    )
    ex = sets.select(F.col("item").alias("x"), "elem")
    ey = sets.select(F.col("item").alias("y"), "elem")
    shared = oriented.select("x", "y").join(ex, "x").join(ey, ["y", "elem"]).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("shared"))
    return (
        oriented.join(shared, ["x", "y"], "left").fillna(0, ["shared"])
        .select("a", "b", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"))
    )


def similar_sets(sets: DataFrame, min_size: int, report_at: float, bands: int, rows: int) -> DataFrame:
    """Pairs of items (sets of at least `min_size`) with Jaccard >= report_at.
    The sets are written once to the checkpoint folder: signatures and
    verification both read them."""
    require_checkpoint_dir(sets.sparkSession)
    sized = sets.join(
        sets.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size).select("item"),
        "item", "left_semi",
    ).checkpoint()
    cands = minhash_candidates(sized, bands, rows)
    return exact_jaccard(sized, cands).where(F.col("jaccard") >= report_at)


def similar_segments(segments: DataFrame, report_at: float = 0.5, min_visitors: int = 5,
                     bands: int = 20, rows: int = 4) -> DataFrame:
    """Segment pairs with similar audiences (20 bands of 4 rows find a pair
    with J >= 0.7 with probability > 0.99)."""
    sets = membership_pairs(segments).select(F.col("id").alias("item"), F.col("visitorId").alias("elem")).distinct()
    out = similar_sets(sets, min_visitors, report_at, bands, rows)
    return out.select(F.col("a").alias("seg_a"), F.col("b").alias("seg_b"), "jaccard")


def similar_visitors(segments: DataFrame, report_at: float = 0.7, min_segments: int = 3,
                     bands: int = 10, rows: int = 6) -> DataFrame:
    """Visitor pairs with nearly the same segment sets (10 bands of 6 rows
    find a pair with J >= 0.9 with probability > 0.999)."""
    sets = membership_pairs(segments).select(F.col("visitorId").alias("item"), F.col("id").alias("elem")).distinct()
    out = similar_sets(sets, min_segments, report_at, bands, rows)
    return out.select(F.col("a").alias("visitor_a"), F.col("b").alias("visitor_b"), "jaccard")
