"""Formatted conversations read back, spans, and templates that rewrite history."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audiflux.llm.chat_format import escape, format_conversations, marked_turns, read_conversations, read_marked_turns, render, unescape

# made up: texts that hold control strings, whole, cut or already escaped
pieces = st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "[ROLE]", "[/TURN]", "\\", "<", "[", "/s>", "s>", "a ", "ä", "\n", "<\\/s>", ""])
texts = st.lists(pieces, max_size=7).map("".join)
roles = st.one_of(st.sampled_from(["user", "assistant", "system", "", "tool"]), texts)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(roles, texts), max_size=6))
def test_turns_and_learned_texts_can_be_read_back(turns):
    text, spans, loss, rewritten = render(turns, marked_turns)
    assert read_marked_turns(text) == turns and rewritten is None
    assert [read_marked_turns(text[a:b]) for a, b in spans] == [[t] for t in turns]
    assert [unescape(text[a:b]) for a, b in loss] == [t for role, t in turns if role == "assistant"]


@given(texts)
def test_escape_can_be_undone(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("</s>", "<s>", "[INST]", "[/INST]"))


def test_spans_in_a_foreign_template():
    turns = [("user", "Hi"), ("assistant", "#"), ("assistant", " yes ")]
    text, spans, loss, _ = render(turns, lambda ts: "BEGIN" + "".join(f"\n{r}: {t.strip()}#" for r, t in ts))
    assert [text[a:b] for a, b in spans] == ["\nuser: Hi#", "\nassistant: ##", "\nassistant: yes#"]
    assert [text[a:b] for a, b in loss] == ["#", "yes"]


@pytest.mark.parametrize("template,at", [
    (lambda ts: f"{len(ts) > 2} " + marked_turns(ts), 2),  # a header that changes
    (lambda ts: marked_turns(ts[-1:]), 1),  # only the last turn is shown
])
def test_rewritten_history_is_found(spark, template, at):
    rows = spark.createDataFrame([(1, n, "assistant", t) for n, t in enumerate("abc")], "conv_id long, turn long, role string, text string")
    row = format_conversations(rows, template).first()
    assert (row.rewritten_at, row.spans, row.loss_spans) == (at, [], [])


def test_odd_rows(spark):
    rows = [(1, 2, "assistant", "z"), (1, None, "user", None), (1, 2, "assistant", "y"), (2, 1, None, "x" * 200_000), (3, 1, "user", ""), (1, 2, "assistant", "y")]
    df = spark.createDataFrame([(*r, "other", 0) for r in rows], "conv_id long, turn long, role string, text string, formatted string, spans int")
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in read_conversations(format_conversations(df)).collect()}
    assert got == {1: ([("user", ""), ("assistant", "y"), ("assistant", "y"), ("assistant", "z")], ["y", "y", "z"]),
                   2: ([("", "x" * 200_000)], []), 3: ([("user", "")], [])}
    assert format_conversations(df.where("conv_id > 3")).count() == 0
