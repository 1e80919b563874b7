"""Near copies and nearest vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

import corpus_pipeline
from lodestar.llm import neighbours, similarity
from lodestar.llm.components import connected_components


def brute_force(rows):
    """Component and link count of each document, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
            for i in sets}
    out = {}
    for i in sorted(sets):
        todo = [i] if i not in out else []
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = i
                todo += near[j]
    return {i: (len(sets[i]), out[i], len(near[i])) for i in sets}


def test_near_copies_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 7)  # so that groups are multiplied in pairs of blocks
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 3_000)
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 60)}" for _ in range(rng.randint(3, 70))] for _ in range(25)]
    rows = []
    for i in range(300):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 9)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one two three")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"])
           for r in similarity.similar_documents(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_chance_phrases_hold_no_group_together(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 6)
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 2**63, 300, dtype=np.uint64) * np.uint64(2) for _ in range(60)]
    for left, right in zip(sets, sets[1:]):
        right[0] = left[1]  # one shingle in common
    sets += [np.append(sets[7][:-k], sets[8][-k:]) for k in range(1, 10)]  # near copies
    sets = [np.sort(s) for s in sets]
    rows = spark.createDataFrame([(k, s.tobytes()) for k, s in enumerate(sets)], "node long, hashes binary")
    rare = spark.createDataFrame([(k, int(v)) for k, s in enumerate(sets) for v in s.view(np.int64)], "node long, shingle long")
    families = similarity.cut_large(rows, rare, rows.selectExpr("node", "0L AS family")).collect()
    assert {r["node"] for r in families} == {7, *range(60, 69)}
    assert len({r["family"] for r in families}) == 1


def test_rare_shingles_are_told_apart_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 100)
    step = 2**34  # all shingles are close neighbours on their axis
    common, twins = np.arange(20) * step, (np.arange(8) + 500) * step
    sets = [np.append(common, (np.arange(8) + 30 + 8 * k) * step) for k in range(10)] + [np.append(common, twins)] * 2
    rows = spark.createDataFrame([(k, np.sort(s).astype(np.uint64).tobytes()) for k, s in enumerate(sets)],
                                 "node long, hashes binary")
    found = {(r["node"], r["shingle"]) for r in similarity.rare_shingles(rows).collect()}
    assert found == {(k, int(v)) for k in (10, 11) for v in twins}


def test_near_copies_of_odd_tables(documents):
    assert similarity.similar_documents(documents([])).count() == 0
    rows = similarity.similar_documents(documents([(7, "a b c"), (7, "a b c"), (None, "a b c"), (8, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (7, 7), (7, 7), (8, 8)]


def test_texts_that_share_an_id_stay_apart(spark, documents):
    def text(name, end=""):
        return " ".join(f"{name}{k}" for k in range(40)) + end

    rows = [(1, text("a")), (5, text("a", " x")), (5, text("b")), (5, text("b")), (6, text("b", " x")),
            (5, text("c")), (7, text("c", " x")), (8, text("d")), (8, text("d", " x")), (8, text("D")), (9, None), (9, "")]
    found = similarity.similar_documents(documents(rows)).collect()
    assert sorted((r["doc_id"], r["component_id"], r["n_links"]) for r in found) == [
        (1, 1, 1), (5, 1, 1), (5, 5, 1), (5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 5, 1), (8, 8, 2), (8, 8, 2), (8, 8, 2),
        (9, 9, 0), (9, 9, 0)]
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, documents(rows), "").collect()]
    assert sorted(k for k in kept if k[0] < 8) == [(1, text("a")), (5, text("b")), (5, text("c"))]
    assert [i for i, _ in kept if i >= 8].count(8) == 1 and {(9, None), (9, "")} <= set(kept)


def test_overlaps_by_both_ways():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.append(rng.integers(0, 400, 60), 1000)).astype(np.uint64) for _ in range(40)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = similarity.overlaps(sets, width=16)
    np.fill_diagonal(got, 0)
    assert np.array_equal(got, np.array(want) * (1 - np.eye(40)))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 12))
    vectors[:200] = vectors[0]  # a hot vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12)]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert table.count() == 3000
    found = neighbours.search(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    assert (found.groupby("query_id")["rank"].apply(list).map(lambda r: r == list(range(1, 21)))).all()
    hits = 0
    for query, part in found.groupby("query_id"):
        near = vectors @ vectors[query]
        near[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -near))[:20]) & set(part["vec_id"]))
        assert np.allclose(part["score"], vectors[part["vec_id"]] @ vectors[query])
    assert hits / len(found) >= 0.9


def test_small_leaves_still_give_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "leaves_for_recall", lambda *_: 1)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(100, 4)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.search(table, table.where("vec_id < 5"), 20).count() == 100


def test_nearest_vectors_of_few_rows(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.search(table, table.where("vec_id = 20"), 20).collect()] == [(20, 1, 1, 1.0)]
    assert neighbours.search(table.limit(0), table.limit(0), 20).count() == 0


def test_very_long_texts_link_at_the_bound():
    shared, own = 99_999, 33_333
    first = np.arange(shared + own, dtype=np.uint64)  # three quarters of the union, to the shingle
    for second, linked in ((first[:shared], True), (first[:shared - 1], False)):
        _, links = similarity.link_sets([first, second], np.ones(2, np.int64), None)
        assert bool(links[0]) is linked


def test_equal_vectors_come_in_the_order_of_their_ids():
    rng = np.random.default_rng(8)
    for _ in range(40):
        base = rng.normal(size=(7, 48))
        rows = pd.DataFrame({"vec_id": rng.permutation(300), "embedding": list(base[rng.integers(0, 7, 300)])})
        got = neighbours.compare(rows.iloc[:30], rows, 60).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        vectors = dict(zip(rows["vec_id"], rows["embedding"]))
        for query, own in got.groupby("query_id"):
            want = sorted((-float((vectors[v] * vectors[query]).sum()), v) for v in vectors if v != query)[:60]
            assert own["vec_id"].tolist() == [v for _, v in want]
