"""Choosing what to store as named objects: safe names, conflicts, and the
objects made from segments and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiflux.functions.text import decode_utf8, percent_encode
from audiflux.operators.messages import _vtype, parse_object, with_parsed
from audiflux.schemas import SEGMENT
from audiflux.sources.json_files import one_object


def name_problem(key: Column) -> Column:
    """Why an object name is unsafe, or null when it is safe: 1 to 1024
    UTF-8 bytes, relative, no empty, '.' or '..' segment."""
    segs = F.split(key, "/", -1)
    return (
        F.when(key.isNull(), "null_key")
        .when(F.octet_length(key) == 0, "empty_key")
        .when(F.octet_length(key) > 1024, "key_too_long")
        .when(key.startswith("/"), "leading_slash")
        .when(F.exists(segs, lambda s: s == ""), "empty_segment")
        .when(F.exists(segs, lambda s: (s == ".") | (s == "..")), "dot_segment")
    )


def resolve_objects(rows: DataFrame, key: str = "object_key", body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(objects to store as (key, value), rejected rows with `reason`).

    A row is rejected for an unsafe name, a null body, or a name that
    storable rows give two or more distinct bodies (a conflict; none of its
    rows is stored).  Exact repeats collapse to one object.  The conflict
    test compares the smallest and largest body per name, which combines
    map-side."""
    reason = name_problem(F.col(key))
    tagged = rows.withColumn("reason", F.when(reason.isNotNull(), reason).when(F.col(body).isNull(), "null_body"))
    ok = tagged.where(F.col("reason").isNull())
    per_key = ok.groupBy(key).agg(F.min(body).alias("lo"), F.max(body).alias("hi"))
    stored = per_key.where(F.col("lo") == F.col("hi")).select(F.col(key).alias("key"), F.col("lo").alias("value"))
    conflicts = per_key.where(F.col("lo") != F.col("hi")).select(key)
    rejected = tagged.where(F.col("reason").isNotNull()).unionByName(
        ok.join(conflicts, key, "left_semi").withColumn("reason", F.lit("conflict"))
    )
    return stored, rejected


def object_members(puts: DataFrame) -> DataFrame:
    """(visitor, segmentId) of each string in the array 'visitors' of object
    bodies; the segment is null unless it is a string."""
    def strings(v: Column) -> Column:
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))

    members = with_parsed(one_object(F.col("body"), "segment:variant,visitors:array<variant>"), lambda v: F.struct(
        strings(v["segment"]).alias("segmentId"), F.transform(v["visitors"], strings).alias("visitors")))
    return (
        puts.select(members.alias("m")).select(F.explode("m.visitors").alias("visitor"), "m.segmentId")
        .where(F.col("visitor").isNotNull())
    )


def segment_object_name(prefix: str = "segments/") -> Column:
    """The object name of segment `id`."""
    return F.concat(F.lit(prefix), percent_encode("id"), F.lit(".json"))


def object_changes(stored: DataFrame, segments: DataFrame, prefix: str = "segments/") -> DataFrame:
    """(object_key, status) of every object in the store or in the export
    `segments`: 'new', 'changed', 'same', or 'kept' if only the store has it.
    An exported segment whose stored object can't be read is 'changed'.

    Lists are compared visitor by visitor across the cluster.  A null visitor
    stands for the object itself, so empty lists take part."""
    old = stored.select("object_key", F.from_json("body", SEGMENT)["visitorIds"].alias("vs")).select(
        "object_key", F.explode_outer("vs").alias("v"), F.lit(1).alias("old"), F.lit(0).alias("new"),
        F.col("vs").isNull().cast("int").alias("unread"))
    new = segments.where(F.col("id").isNotNull()).select(segment_object_name(prefix).alias("object_key"), "visitorIds").select(
        "object_key", F.explode_outer("visitorIds").alias("v"), F.lit(0).alias("old"), F.lit(1).alias("new"), F.lit(0).alias("unread"))
    sides = old.unionByName(new).groupBy("object_key", "v").agg(*[F.max(c).alias(c) for c in ("old", "new", "unread")])
    differs = (F.col("v").isNotNull() & (F.col("old") != F.col("new"))) | (F.col("unread") == 1)
    status = (
        F.when(F.max("new") == 0, "kept").when(F.max("old") == 0, "new").when(F.max(differs), "changed").otherwise("same")
    )
    return sides.groupBy("object_key").agg(status.alias("status"))


def segment_object_parts(segments: DataFrame, prefix: str = "segments/", part_size: int = 50_000) -> DataFrame:
    """(key, part, value): the pieces, in order, of one JSON object per non-null
    segment id, {"id", "visitorIds"} with its distinct non-null visitors, sorted,
    named prefix + percent-encoded id + '.json'.

    Visitors are sorted across the cluster by (segment, visitor) and cut into
    parts of at most `part_size`, so no task holds the list of a large segment."""
    named = segments.where(F.col("id").isNotNull())
    visitors = named.select("id", F.explode("visitorIds").alias("v")).where(F.col("v").isNotNull()).distinct()
    ordered = visitors.repartitionByRange("id", "v").sortWithinPartitions("id", "v")
    parts = (
        ordered.withColumn("part", F.floor(F.monotonically_increasing_id() / part_size))
        .groupBy("id", "part").agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .withColumn("first", F.row_number().over(Window.partitionBy("id").orderBy("part")) == 1)
    )

    def items(values: Column) -> Column:
        return F.regexp_replace(F.to_json(values), r"^\[|\]$", "")

    ends = named.select("id").distinct().select("id", F.explode(F.array(
        F.struct(F.lit(-1).cast("long").alias("part"),
                 F.concat(F.lit('{"id":'), items(F.array("id")), F.lit(',"visitorIds":[')).alias("value")),
        F.struct(F.lit(2**63 - 1).alias("part"), F.lit("]}").alias("value")))).alias("e")).select("id", "e.*")
    body = parts.select("id", "part", F.concat(F.when(F.col("first"), "").otherwise(","), items(F.col("vs"))).alias("value"))
    return ends.unionByName(body).select(segment_object_name(prefix).alias("key"), "part", "value")


def message_objects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(objects named encoded-key/encoded-id.json holding the message text,
    rejected rows with position and reason) for topic rows whose key is
    non-empty and whose value is one JSON object with a non-empty string
    id; names reached with different bodies are conflicts."""
    def judged(v: Column) -> Column:
        rid = F.when(_vtype(v, "$.id") == "STRING", F.variant_get(v, "$.id", "string"))
        problem = (
            F.when(F.col("key").isNull() | (F.octet_length("key") == 0), "no_key")
            .when(F.col("value").isNull(), "null_value")
            .when(~F.is_valid_utf8(F.col("value").cast("string")), "bad_utf8")
            .when(v.isNull(), "not_json")
        )
        return with_parsed(rid, lambda rid: F.struct(
            F.coalesce(problem, F.when(F.coalesce(rid, F.lit("")) == "", "no_id")).alias("problem"),
            F.concat(percent_encode(decode_utf8("key")), F.lit("/"), percent_encode(rid), F.lit(".json")).alias("name")))

    # Exploding a list of one keeps what was worked out for a row from being worked out again wherever it is used.
    text = decode_utf8("value")
    found = raw.select("topic", "partition", "offset", text.alias("text"),
                       F.explode(F.array(with_parsed(parse_object(text), judged))).alias("f"))
    tagged = found.select("topic", "partition", "offset", "text", "f.name",
                          F.coalesce("f.problem", name_problem(F.col("f.name"))).alias("reason"))
    ok = tagged.where(F.col("reason").isNull())
    per = ok.groupBy("name").agg(F.min("text").alias("lo"), F.max("text").alias("hi"))
    stored = per.where(F.col("lo") == F.col("hi")).select(F.col("name").alias("key"), F.col("lo").alias("value"))
    conflicts = per.where(F.col("lo") != F.col("hi")).select("name")
    rejected = tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason").unionByName(
        ok.join(conflicts, "name", "left_semi").select("topic", "partition", "offset", F.lit("conflict").alias("reason"))
    )
    return stored, rejected
