"""Segment-pair jobs against their SQL statements, with the default block
size and with a tiny one that cuts the segments of most visitors into blocks."""

import os
from itertools import combinations

import pytest

from audiflux.plans import pairs, sql_statement
from tests.helpers import assert_matches_sql

JOBS = ["segment_overlap", "segment_cooccurrence_top5", "segment_containment"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("block", [2000, 3])
def test_pairs_match_sql(spark, data_dir, name, folder, block):
    tables = os.path.join(data_dir, folder)
    df = getattr(pairs, name)(spark, tables, block=block)
    assert_matches_sql(df, sql_statement(name), tables, f"{name}@{folder}/{block}")


def test_containment_sends_no_table_through_the_driver(spark):
    from audiflux.operators.pairs import segment_containment

    got = segment_containment(spark.createDataFrame([("a", ["v"]), ("b", ["v", "w"])], "id STRING, visitorIds ARRAY<STRING>"))
    assert [tuple(r) for r in got.collect()] == [("a", "b", 1, 2)]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_found_by_numbers_that_sort_like_ids(spark):
    from audiflux.operators.pairs import _memberships

    rows = [(s, ["v", "w" + s]) for s in ("b", "ä", "a", "B", "", "\U0001f600", "￮")] + [("a", ["v", None]), (None, ["x"])]
    members, names = _memberships(spark.createDataFrame(rows, "id STRING, visitorIds ARRAY<STRING>").repartition(4))
    assert {kind for _, kind in members.dtypes} == {"bigint"}
    assert sorted(r.degree for r in members.collect()) == [1] * 7 + [7] * 7
    assert [r.name for r in names.orderBy("seg").collect()] == sorted({s for s, _ in rows if s is not None})


def test_only_pairs_that_may_leave_out_the_same_visitor_are_looked_up(spark, monkeypatch):
    """Segments of a group share three visitors, those of different groups one."""
    from audiflux.operators import pairs as operators

    held = {(g, i): [f"{g}-{n}" for n in range(3)] for g in range(6) for i in range(6)}
    others = [(a, b) for a, b in combinations(held, 2) if a[0] != b[0]]
    for a, b in others:
        held[a].append(f"{a}{b}")
        held[b].append(f"{a}{b}")
    looked_up, look_up = [], operators._look_up
    monkeypatch.setattr(operators, "_look_up", lambda pairs, *tables: looked_up.append(pairs.count()) or look_up(pairs, *tables))
    df = spark.createDataFrame([(f"{g}{i}", vs) for (g, i), vs in held.items()], "id STRING, visitorIds ARRAY<STRING>")
    got = operators.segment_cooccurrence_top(df)
    assert sorted((r.id, r.other_id, r.shared) for r in got.collect()) == [
        (f"{g}{i}", f"{g}{j}", 3) for g in range(6) for i in range(6) for j in range(6) if i != j]
    assert sum(looked_up) < len(others)


def test_cooccurrence_of_null_repeated_and_empty_rows(spark):
    from audiflux.operators.pairs import segment_cooccurrence_top

    rows = [("a", ["v", "v", None]), ("a", ["w"]), ("a", ["w"]), ("b", ["w", "v"]), (None, ["v", "w"]), ("c", []), ("d", None), ("", ["w"])]
    got = segment_cooccurrence_top(spark.createDataFrame(rows, "id STRING, visitorIds ARRAY<STRING>"))
    assert sorted(tuple(r) for r in got.collect()) == [("", 1, "a", 1), ("", 2, "b", 1), ("a", 1, "b", 2), ("a", 2, "", 1), ("b", 1, "a", 2), ("b", 2, "", 1)]
