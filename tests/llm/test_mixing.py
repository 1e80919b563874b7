"""The mix meets its targets, keeps its limits and follows the curriculum."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lodestar.llm.mixing import mix_documents, plan_mix, source_targets


def shared_out(sizes: dict, budget: float = 1.5, most: int = 2) -> dict:
    """Targets by handing the excess on until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), budget * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 500, "c": 40, "d": 3000, None: 70, "é": 5},
    {"a": 900}, {"a": 0, "b": 50}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_mix_takes_what_is_due(documents):
    rows = [(i, "word " * (i % 7 + 1), None, "abc"[i % 3]) for i in range(900)]
    rows += [(1000, None, None, None), (1001, "", None, "a"), (1002, "one two", None, None), (5, "again x", None, "a")]
    plan = plan_mix(documents(rows), 4).collect()
    assert len(plan) == len(rows)
    taken, target = defaultdict(int), {}
    for r in plan:
        assert r["size"] == len((r["text"] or "").split()) and len(r["positions"]) <= 2
        assert all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] += len(r["positions"]) * r["size"]
        target[r["source"]] = r["target"]
    for source, words in taken.items():
        assert abs(words - target[source]) <= 7
    mixed = mix_documents(documents(rows), 4).collect()
    assert len(mixed) == sum(len(r["positions"]) for r in plan)
    places = [r["position"] for r in mixed]
    assert places == sorted(places)
    # Heavy sources are due later than light ones.
    mean = {s: sum(p := [r["position"] for r in mixed if r["source"] == s]) / len(p) for s in "ab"}
    assert mean["a"] > mean["b"]


def test_empty_table_and_clashing_columns(documents):
    assert plan_mix(documents([]), 1).count() == 0
    clash = documents([(1, "a b c", None, "s")]).selectExpr("*", "'x' as size", "1 as position", "2 as weight")
    row = mix_documents(clash, 1).first()
    assert row["weight"] == 2 and 0 <= row["position"] <= 1
