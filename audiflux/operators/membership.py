"""Row-shaping operators: explode lists into memberships, bind rows to an
entity schema, decode raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiflux.functions.text import decode_utf8


def explode_visitors(df: DataFrame, array_col: str = "visitorIds", out: str = "visitorId",
                     piece: int | None = None) -> DataFrame:
    """One row per list element, carrying the other columns.

    Null and empty lists give no row; a null element gives a null visitor.

    Every row carries its whole list.  Spark compiles a plain explode into code
    that holds all rows of one list at once, the square of its length; with a
    lambda inside, it makes them one after another.  With `piece`, lists are cut
    into pieces of so many elements, whose rows are made in different tasks."""
    if not piece:
        return df.withColumn(out, F.explode(F.transform(array_col, lambda v: v)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(array_col), F.lit(1)), F.lit(piece))
    pieces = df.withColumn(out, F.explode(F.transform(starts, lambda i: F.slice(array_col, i, piece))))
    return explode_visitors(pieces.repartition(out), out, out)


def segment_memberships(segments: DataFrame) -> DataFrame:
    """Flatten segments into memberships (id = the visitor, segmentId)."""
    return segments.select(
        F.explode("visitorIds").alias("id"), F.col("id").alias("segmentId")
    )


def membership_pairs(segments: DataFrame, visitor: str = "visitorId", segment: str = "id") -> DataFrame:
    """(visitor, segment) pairs with both sides non-null."""
    return (
        segments.where(F.col("id").isNotNull())
        .select(F.explode("visitorIds").alias(visitor), F.col("id").alias(segment))
        .where(F.col(visitor).isNotNull())
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind rows to an entity schema by field name (fields stay nullable)."""
    return df.to(schema)


def decode_messages(raw: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8 text and drop the broker metadata."""
    return raw.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
