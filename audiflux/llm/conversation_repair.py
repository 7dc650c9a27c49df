"""The cheapest edits that make a conversation well formed: an optional system
turn, then user and assistant in turn, ending with the assistant.

The cost of finishing from each state of that pattern is computed backward over
the rows.  Only every square root's worth of these cost vectors is kept; the
blocks between are computed again on the way forward, where the edits are chosen.
Working memory thus grows with the square root of the conversation's length."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.llm.conversations import TURNS, by_conversation
from audiflux.llm.words import slices

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: nothing yet, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_SPACE = " \t\n\v\f\r"


def fault(role: str, text: str, seen: set) -> str | None:
    """The row's first fault, given the rows seen before; adds the row to them."""
    repeated = (role, text) in seen
    seen.add((role, text))
    words = text.rstrip(_SPACE)
    if not words:
        return "blank"
    if repeated:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


def _kept(state: int, role: str) -> int | None:
    """The state after a row that keeps its role, or None if the pattern forbids it."""
    if role[:1] == "s" and state == _START:
        return _SYSTEM
    after = _NEXT[state]
    return after if role[:1] == _ROLE[after][0] else None


def _edits(state: int, role: str, found: str | None) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of every edit that uses up a row."""
    yield "D", DELETE, state
    if found not in ("blank", "duplicate"):
        extra = TRUNCATED if found else 0
        if (after := _kept(state, role)) is not None:
            yield "K", extra, after
        yield "R", REROLE + extra, _NEXT[state]


def _with_inserts(costs: list) -> list:
    for _ in costs:
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return costs


def _before(row: tuple, after: list) -> list:
    """The costs before a row, from those after it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in _edits(state, *row)) for state in range(4)])


def cheapest_edits(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """(cost, edits) for rows (role, fault): K keeps a row, R gives it the role that
    fits, D deletes it, I inserts the turn that fits.  Of equally cheap edits, those
    that come first in ASCII order."""
    size = isqrt(len(rows)) + 1
    costs = _with_inserts([0, inf, inf, 0])
    borders = {len(rows): costs}
    for n in range(len(rows) - 1, -1, -1):
        costs = _before(rows[n], costs)
        if n % size == 0:
            borders[n] = costs
    total, state, edits = costs[_START], _START, []
    for start in range(0, max(len(rows), 1), size):
        end = min(start + size, len(rows))
        block = [borders[end]]
        for row in reversed(rows[start:end]):
            block.append(_before(row, block[-1]))
        block.reverse()
        n = start
        while n < end or (end == len(rows) and block[-1][state]):
            left = block[n - start]
            options = [("I", INSERT + left[_NEXT[state]], _NEXT[state])]
            if n < end:
                options += [(e, cost + block[n + 1 - start][then], then) for e, cost, then in _edits(state, *rows[n])]
            edit, _, state = min(o for o in options if o[1] == left[state])
            edits.append(edit)
            n += edit != "I"
    return total, "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    out, state, rows = [], _START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = _kept(state, role) if edit == "K" else _NEXT[state]
        out.append((role if edit == "K" else _ROLE[state], text))
    return out


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _repair(turns: list[dict]) -> dict:
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    seen: set = set()
    faults = [fault(t["role"], t["text"], seen) for t in turns]
    initials = [t["role"][:1] for t in turns]
    cost, edits = cheapest_edits([(t["role"], f) for t, f in zip(turns, faults)])
    repaired = apply_edits([(t["role"], t["text"]) for t in turns], edits)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "turns": [{"role": role, "text": text} for role, text in repaired],
    }


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns)
    from rows (conv_id, turn, role, text); other columns are ignored.

    Counts describe the rows as they are: missing turn numbers, rows by first
    fault, and neighbours whose roles may not follow each other.  Rows are taken by
    turn, null turns first; a null role or text reads as empty.  `turns` is the
    repaired conversation and `audit` has one letter for each edit.  Ids of
    `conversations` without any row get zeros and no turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        schema = pa.schema([*((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("turns", turn)])
        for batch in slices(batches):
            out = pa.RecordBatch.from_pylist([_repair(turns) for turns in batch["turns"].to_pylist()], schema)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *out.columns], ["conv_id", *schema.names])

    grouped = by_conversation(rows)
    if conversations is not None:
        grouped = conversations.select("conv_id").distinct().join(grouped, "conv_id", "left").withColumn(
            "turns", F.coalesce("turns", F.array().cast(grouped.schema["turns"].dataType)))
    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, {TURNS}")
