"""Quality by trees and by n-grams: accuracy on unseen rows, rule counts, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import ngram_quality as ngrams
from lodestar.llm import quality_trees as trees


def corpus(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up documents for the test: good ones in plain words, bad ones shouted or full of signs."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(12, 60))]
        good = i % 4 != 0
        bad = " ".join(w.upper() + "!!" for w in words) if i % 8 else " ".join(w + "###" for w in words)
        rows.append((i, " ".join(words) + "." if good else bad, int(good)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rows = corpus(600, 1)
    return documents([r[:2] for r in rows]), spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x" * 300_000), (5, "one"), (5, "one"), (None, "no key at all")]


def test_trees_tell_unseen_documents_apart(documents, labelled):
    model = trees.fit_quality(*labelled)
    rows = corpus(200, 2)
    got = {r["doc_id"]: r["score"] for r in trees.score_quality(documents([r[:2] for r in rows]), model, ["doc_id"]).collect()}
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows]) > 0.97
    odd = trees.score_quality(documents(ODD), model, ["doc_id"]).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_flattened_trees_equal_a_walk():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4))
    model = trees.fit_trees(x, (x[:, 0] * x[:, 1] > 0).astype(float), rounds=5, depth=3)

    def walk(row):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            at = 0
            while at < len(feature):
                at = 2 * at + 1 + int(row[feature[at]] > threshold[at])
            total += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.score(x), [walk(row) for row in x])


def test_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents([(1, "some text")])
    assert trees.score_quality(docs, trees.fit_quality(docs, none), ["doc_id"]).first()["score"] == 0.5
    assert ngrams.apply_rules(docs, ngrams.fit_ngrams(docs, none), ["doc_id"]).first()["probability"] > 0.99


def test_ngrams_tell_unseen_documents_apart(documents, labelled):
    model = ngrams.fit_ngrams(*labelled)
    rows = corpus(200, 2)
    got = {r["doc_id"]: r["probability"] for r in ngrams.apply_rules(documents([r[:2] for r in rows]), model, ["doc_id"]).collect()}
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in rows]) > 0.97
    assert ngrams.apply_rules(documents(ODD), model, ["doc_id"]).count() == len(ODD)
    assert ngrams.apply_rules(documents([]), model, ["doc_id"]).count() == 0


def test_rule_counts_match_plain_counting():
    rng = random.Random(5)
    known = ngrams.WordHashes()
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "é# ", "\n", "a b\n", "\t", "c"]) for _ in range(rng.randint(0, 60)))
        words = text.encode().split()
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {r for r, n in Counter(runs).items() if n > 1}
        again = {i + k for i, r in enumerate(runs) if r in often for k in range(5)}
        lines = [v for v in text.split("\n") if v.split()]
        want = (len(words), sum(len(w.decode()) for w in words), text.count("#"), len(lines) - len(set(lines)), len(again))
        assert ngrams.rule_statistics(text.encode(), words, known.of(words)) == want
