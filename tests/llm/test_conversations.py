"""Conversation trees against a plain tree in memory."""

from __future__ import annotations

import hashlib
import random

from lodestar.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(turns: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict[tuple, list[int]] = {}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    children = {node: [n for n in members if n and n[:-1] == node] for node in members}

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    out = {}
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(node))))
        out[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                                      *below(node), hashlib.sha256(ends.encode()).hexdigest())
    return out


def result(frame) -> dict:
    rows = frame.collect()
    out = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                        r["saved_tokens"], r["ends_sha256"]) for r in rows}
    assert len(out) == len(rows)
    return out


def table(spark, turns: dict[int, list[tuple[str, str]]]):
    rows = [(conv, at, *turn) for conv, said in turns.items() for at, turn in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def test_same_as_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_IDS", 8)
    # Invented turns of few words, so that many conversations begin alike and part within blocks and at their ends.
    rng = random.Random(7)
    turns = {}
    for conv in range(-3, 120):
        start = turns[rng.choice(list(turns))][:rng.randint(0, 20)] if turns else []
        turns[conv] = start + [(rng.choice("ua"), rng.choice(["yes", "no", "é" * 9])) for _ in range(rng.randint(0, 12))]
    turns = {conv: said for conv, said in turns.items() if said}
    turns |= {500 + k: turns[100] for k in range(40)}
    assert result(conversations.conversation_tree(table(spark, turns).withColumn("depth", conversations.F.lit(1)))) == plain_tree(turns)


def test_turnless_conversations(spark):
    turns = {1: [("u", "hi")], 2: [], 3: [], 4: [("u", "hi"), ("a", "hello")]}
    numbered = conversations.number_turns(table(spark, turns))
    members = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    assert result(conversations.prefix_tree(numbered, members)) == plain_tree(turns)


def test_odd_turns(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, "second"), (1, 0, None, "second"), (1, 1, "u", None),
            (2, 5, "u", "first"), (2, 6, "", "second"), (None, 0, "u", "lost"), (3, 0, "u", "long" * 50_000)]
    said = {1: [("u", "first"), ("", "second"), ("", "second"), ("u", "")], 2: [("u", "first"), ("", "second")],
            3: [("u", "long" * 50_000)]}
    assert result(conversations.conversation_tree(spark.createDataFrame(rows, TURNS))) == plain_tree(said)
    assert conversations.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
