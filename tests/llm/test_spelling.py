"""Spelling variants against plain comparisons of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lodestar.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_pairs(texts: list[str | None], min_length: int = 7, ratio: int = 10) -> dict:
    lower = {c: c + 32 for c in range(65, 91)}
    runs = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in runs.items() if len(w) >= min_length and n > 1}
    near = {w: sorted((v for v in words if one_apart(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= ratio * words[w] else None for w, v in near.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def result(frame) -> dict:
    rows = frame.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


# Invented words with slips of one and two letters, at the start, in the middle and at the end.
def misspelt(seed: int) -> list[str]:
    rng = random.Random(seed)
    base = ["".join(rng.choices("abcdé", k=rng.randint(6, 11))) for _ in range(60)]
    texts = ["wanderung " * 500, "wanderun " * 30, "wandeun " * 2]  # a chain of forms
    for word in base:
        texts.append(" ".join([word.upper()] + [word] * rng.choice([1, 3, 40])))
        for _ in range(6):
            slip = word
            for _ in range(rng.randint(1, 2)):
                at = rng.randint(0, len(slip))
                slip = slip[:at] + rng.choice(["", "x", "é"]) + slip[at + rng.randint(0, 1):]
            texts.append(f"{slip}, {slip}. " * rng.choice([1, 1, 3]))
    return texts


@pytest.mark.parametrize("part", [1024, 16])
def test_same_as_comparing_all_pairs(documents, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART_WORDS", part)  # small parts are split into blocks
    texts = misspelt(part)
    want = by_pairs(texts)
    assert sum(row[3] > 0 for row in want.values()) > 100
    assert sum(row[0] is not None and row[1] != row[0] for row in want.values()) > 0
    assert result(spelling.group_variants(documents(list(enumerate(texts))))) == want


def test_odd_texts(spark, documents):
    long = "ab" * 4000
    texts = [None, "", "  \n", "short words only", "Ærøskøbing ærøskøbing Ærøskøbing", "letters日letters letters日letters",
             f"{long} {long}", f"{long}c {long}c", "straße straßen " * 2, "once-only", "naïveté×naïveté naivete×naivete"]
    rows = documents(list(enumerate(texts)) + [(5, texts[5])])
    assert result(spelling.group_variants(rows.withColumn("word", rows.text))) == by_pairs(texts + [texts[5]])
    assert spelling.group_variants(documents([(1, None)]).limit(0)).count() == 0
