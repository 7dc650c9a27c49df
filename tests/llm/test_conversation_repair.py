"""Cheapest repairs against a search through all edits."""

import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from audiflux.llm.conversation_repair import apply_edits, cheapest_edits, repair_conversations

rows = st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.sampled_from([None, None, None, "blank", "duplicate", "truncated"]))


def _search(turns):
    """Cheapest edits first, then by ASCII order, over every sequence of edits."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, n, roles = heapq.heappop(queue)
        if n == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        short = roles if len(roles) < 2 else roles[0] + "." + roles[-1]
        if (n, short) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((n, short))
        for r in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", n, roles + r))
        if n < len(turns):
            role, fault = turns[n]
            heapq.heappush(queue, (cost + 4, edits + "D", n + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                heapq.heappush(queue, (cost + extra, edits + "K", n + 1, roles + (role[:1] or "-")))
                for r in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", n + 1, roles + r))


@settings(max_examples=400, deadline=None)
@given(st.lists(rows, max_size=9))
def test_matches_search(turns):
    assert cheapest_edits(turns) == _search(turns)
    repaired = apply_edits([(role, "") for role, _ in turns], cheapest_edits(turns)[1])
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_long_conversation():
    turns = [("user", None), ("assistant", None)] * 30_000
    assert cheapest_edits(turns[:-1]) == (3, "K" * 59_999 + "I")


def test_conversations(spark):
    # made up: a dialogue with a repeated, an empty, an unfinished and a missing turn
    data = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Yes \n"), (1, 6, "user", " \t"),
            (2, None, None, None), (2, None, "user", "Why?")]
    df = spark.createDataFrame([(*r, 1, "x") for r in data], "conv_id long, turn long, role string, text string, cost int, turns string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    got = {r.conv_id: r[1:8] + ([tuple(t) for t in r.turns],) for r in repair_conversations(df, ids).collect()}
    assert got == {
        1: (2, 1, 1, 1, 1, 11, "KKDKD", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes \n")]),
        2: (0, 1, 0, 0, 1, 7, "DKI", [("user", "Why?"), ("assistant", "")]),
        3: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert repair_conversations(df.where("conv_id > 2")).count() == 0
