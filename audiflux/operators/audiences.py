"""Audiences from segment lists: built by definition, chosen for reach,
brought to one spelling, handed out under pseudonyms, and with visitors
found or erased on request."""

from __future__ import annotations

import hmac
import string
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiflux.operators.membership import membership_pairs
from audiflux.session import require_checkpoint_dir


def clean_id(c: Column | str) -> Column:
    """An id without ASCII white space around it, A-Z in lower case; null
    when nothing is left."""
    trimmed = F.btrim(c, F.lit("\t\n\x0b\x0c\r "))
    return F.nullif(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def clean_segments(segments: DataFrame) -> DataFrame:
    """(id, visitorIds): one row per cleaned segment id with the sorted,
    distinct cleaned visitors of all its rows.  Ids that are null or blank
    give nothing."""
    return (
        segments.select(clean_id("id").alias("id"), F.explode_outer("visitorIds").alias("v"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.array_sort(F.collect_set(clean_id("v"))).alias("visitorIds"))
    )


def build_audiences(segments: DataFrame, definitions: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """(audience, visitorId) for definitions {name: {"all": ids, "any": ids,
    "none": ids}}: visitors in every `all` segment, in one of the `any`
    segments if there are any, and in no `none` segment.

    Only memberships of named segments are shuffled, once for all
    definitions; a visitor's set is no longer than the list of those names."""
    for name, d in definitions.items():
        if unknown := set(d) - {"all", "any", "none"}:
            raise ValueError(f"audience {name!r}: unknown lists {sorted(unknown)}")
        if not d.get("all") and not d.get("any"):
            raise ValueError(f"audience {name!r} needs segment ids in 'all' or 'any'")
    named = sorted({i for d in definitions.values() for ids in d.values() for i in ids})
    held = (
        membership_pairs(segments.where(F.col("id").isin(named)))
        .groupBy("visitorId").agg(F.collect_set("id").alias("ids"))
    )

    def matches(d: Mapping[str, Sequence[str]]) -> Column:
        tests = [F.array_contains("ids", i) for i in d.get("all", [])]
        tests += [~F.array_contains("ids", i) for i in d.get("none", [])]
        if d.get("any"):
            tests.append(F.arrays_overlap("ids", F.array(*map(F.lit, d["any"]))))
        return reduce(and_, tests)

    names = F.array(*[F.when(matches(d), F.lit(name)) for name, d in definitions.items()]).cast("array<string>")
    return held.select(F.explode(F.array_compact(names)).alias("audience"), "visitorId")


def plan_reach(segments: DataFrame, picks: int = 20) -> DataFrame:
    """(rank, id, added, reached): up to `picks` segments, each the one that
    adds most visitors to those before it, ties to the smallest id.

    Visitors with the same segments are counted together once.  A pick then
    costs one pass over these groups and a shuffle of one count per segment;
    the driver sees the winner only."""
    spark = segments.sparkSession
    require_checkpoint_dir(spark)
    groups = (
        membership_pairs(segments)
        .groupBy("visitorId").agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    chosen: list[tuple[int, str, int, int]] = []
    reached = 0
    while len(chosen) < picks:
        left = groups
        if chosen:
            left = groups.where(~F.arrays_overlap("ids", F.array(*[F.lit(c[1]) for c in chosen])))
        best = (
            left.select(F.explode("ids").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("added"))
            .orderBy(F.desc("added"), "id").first()
        )
        if best is None:
            break
        reached += best.added
        chosen.append((len(chosen) + 1, best.id, best.added, reached))
    return spark.createDataFrame(chosen, "rank INT, id STRING, added BIGINT, reached BIGINT")


def requested_ids(requests: DataFrame, id_col: str = "id") -> DataFrame:
    """The distinct cleaned ids of erasure requests, blank ones left out."""
    return requests.select(clean_id(id_col).alias("asked")).where(F.col("asked").isNotNull()).distinct()


def erase_from_segments(segments: DataFrame, requests: DataFrame, id_col: str = "id") -> DataFrame:
    """`segments` row by row without list elements whose cleaned form was
    requested; what stays keeps its order, nulls and repeats.

    Elements are matched by an anti-join, so neither the requests nor a
    visitor found in many lists has to fit into one task."""
    require_checkpoint_dir(segments.sparkSession)
    rows = segments.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    elements = rows.select("_row", F.posexplode("visitorIds").alias("_pos", "_v"))
    kept = (
        elements.join(requested_ids(requests, id_col), clean_id("_v") == F.col("asked"), "left_anti")
        .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_pos", "_v"))).alias("_kept"))
    )
    stays = F.coalesce(F.col("_kept._v"), F.array().cast("array<string>"))
    return rows.join(kept, "_row", "left").select(
        *[F.when(F.col(c).isNotNull(), stays).alias(c) if c == "visitorIds" else F.col(c) for c in segments.columns])


def erase_rows(visitors: DataFrame, requests: DataFrame, id_col: str = "id") -> DataFrame:
    """Visitor lists without the rows of requested visitors."""
    return visitors.join(requested_ids(requests, id_col), clean_id("id") == F.col("asked"), "left_anti")


def visitor_entries(pairs: DataFrame, requests: DataFrame, id_col: str = "id") -> DataFrame:
    """(visitorId, source, segmentId, entries): how often each requested visitor
    stands in `pairs` (source, visitor, segmentId), under any case or padding.

    Only pairs of requested visitors are counted; they are combined before the
    shuffle, so a visitor found in many lists reaches it once per segment and task."""
    return (
        pairs.join(requested_ids(requests, id_col), clean_id("visitor") == F.col("asked"))
        .groupBy(F.col("asked").alias("visitorId"), "source", "segmentId").agg(F.count(F.lit(1)).alias("entries"))
    )


def pseudonymous_audiences(segments: DataFrame, secret: str, smallest: int = 20) -> DataFrame:
    """(id, pseudonym): the distinct visitors of each cleaned segment that has at
    least `smallest` of them, each as HMAC-SHA-256 of the cleaned id under `secret`.

    The secret reaches the tasks inside the function, not as a value of the
    query, since Spark logs query plans."""
    if not secret:
        raise ValueError("a secret is needed to make pseudonyms")
    key = secret.encode()
    members = (
        segments.select(clean_id("id").alias("id"), F.explode("visitorIds").alias("v")).select("id", clean_id("v").alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull()).distinct()
    )
    large = members.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= smallest).select("id")

    def replace_visitors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [hmac.digest(key, v.encode(), "sha256").hex() for v in batch["v"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string())], ["id", "pseudonym"])

    return members.join(large, "id").select("id", "v").mapInArrow(replace_visitors, "id STRING, pseudonym STRING")
