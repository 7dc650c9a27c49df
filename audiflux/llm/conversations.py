"""Conversations as one row each, the form in which they are formatted and repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "turns array<struct<role:string,text:string>>"


def by_conversation(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): the conversation's
    (turn, role, text) by turn, null turns first, equal turns by role and text.
    A null role or text reads as empty."""
    row = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))


def joined(turns: Column, line, between: str = "") -> Column:
    """The text that `line` makes of each turn, one after the other."""
    return F.array_join(F.transform(turns, line), between)
