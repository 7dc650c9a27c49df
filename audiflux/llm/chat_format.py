"""Chat conversations rendered by a template that is treated as a black box.

A template is any function from a list of (role, text) turns to a string.  Where
a turn stands in the result is found by rendering the conversation turn by turn:
what a turn adds is its span.  Where its text stands inside the span is found by
rendering the turn once more with a marker as its text.  If a longer conversation
does not begin with what the shorter one gave, the template rewrites history;
spans would then be wrong, so none are given."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiflux.llm.conversations import TURNS, by_conversation
from audiflux.llm.words import slices

Turns = list[tuple[str, str]]

#: What opens and closes a turn of each role; other roles are named in the text.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[TURN]", "[ROLE]", "[/TURN]")

_CONTROLS = [m for marks in MARKS.values() for m in marks] + list(OTHER)
_IN_TEXT = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in _CONTROLS))
_TURN = re.compile("|".join([f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items()]
                            + [rf"\[TURN\](?P<role>.*?)\[ROLE\](?P<other>.*?)\[/TURN\]"]), re.S)
_PROBE = "text"


def escape(text: str) -> str:
    """`text` with a backslash put into each control string, behind its first
    character; one that has backslashes there already gets one more."""
    return _IN_TEXT.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _IN_TEXT.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def marked_turns(turns: Turns) -> str:
    """The default template: each turn between the marks of its role."""
    out = []
    for role, text in turns:
        if role in MARKS:
            out.append(f"{MARKS[role][0]}{escape(text)}{MARKS[role][1]}")
        else:
            out.append(f"{OTHER[0]}{escape(role)}{OTHER[1]}{escape(text)}{OTHER[2]}")
    return "".join(out)


def read_marked_turns(formatted: str) -> Turns:
    """The turns from which `marked_turns` made `formatted`."""
    found = []
    for m in _TURN.finditer(formatted):
        role = m["role"] if m.lastgroup == "other" else m.lastgroup
        found.append((unescape(role), unescape(m[m.lastgroup])))
    return found


def render(turns: Turns, template: Callable[[Turns], str], learn: str = "assistant") -> tuple[str, list, list, int | None]:
    """(text, span of each turn, span of each text of role `learn`, number of the
    first turn that changes what stood before it)."""
    before, spans, loss = template([]), [], []
    for n, (role, _) in enumerate(turns):
        now = template(turns[: n + 1])
        if not now.startswith(before):
            return template(turns), [], [], n
        spans.append((len(before), len(now)))
        if role == learn:
            probed = template([*turns[:n], (role, _PROBE)])
            start = probed.find(_PROBE, len(before))
            if start >= 0:
                loss.append((start, len(now) - (len(probed) - start - len(_PROBE))))
        before = now
    return before, spans, loss, None


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] = marked_turns, learn: str = "assistant") -> DataFrame:
    """(conv_id, formatted, spans, loss_spans, rewritten_at) from rows (conv_id,
    turn, role, text); other columns are ignored.

    Spans count code points, the end excluded.  `loss_spans` cover the texts of role
    `learn` and no markup.  `rewritten_at` is null, or the number of the first turn that
    makes the template change earlier output; there are no spans then.  A template
    is run once or twice for each turn, on all turns so far."""
    span = "array<struct<start:int,end:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [render([(t["role"], t["text"]) for t in turns], template, learn) for turns in batch["turns"].to_pylist()]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            text, turn, loss, rewritten = zip(*done)
            as_spans = [pa.array([[{"start": a, "end": b} for a, b in s] for s in part], spans) for part in (turn, loss)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(text, pa.string()), *as_spans, pa.array(rewritten, pa.int32())],
                                             ["conv_id", "formatted", "spans", "loss_spans", "rewritten_at"])

    conversations = by_conversation(rows)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(run, f"conv_id {kind}, formatted string, spans {span}, loss_spans {span}, rewritten_at int")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """`formatted` conversations of the default template with the `turns` and, in
    `learned`, the texts under the loss spans that can be read back from them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, spans = batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read_marked_turns(t)] for t in texts]
            learned = [[unescape(t[s["start"]:s["end"]]) for s in found] for t, found in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["formatted"], pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.list_(pa.string()))], ["conv_id", "formatted", "turns", "learned"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, f"conv_id {kind}, formatted string, {TURNS}, learned array<string>")
