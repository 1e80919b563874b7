"""Boosted trees on made-up rows: the stopping rule, ensembles that need more
rounds than the first fit has, and cut ensembles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from lodestar.models import trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(-3, 3, (400, 2))
    y = 5 * np.sin(x[:, 0]) + x[:, 1] ** 2
    return spark.createDataFrame([(float(a), float(b), float(v), i % 5 == 0) for i, ((a, b), v) in enumerate(zip(x, y))],
                                 "a double, b double, y double, valid boolean").coalesce(2).cache()


def test_best_round_waits_for_patience():
    assert trees.best_round([5, 4, 4.5, 4.6, 3, 6], patience=3) == 5
    assert trees.best_round([5, 4, 4.5, 4.6, 3, 6], patience=2) == 2


def test_ensemble_grows_past_its_first_length(rows):
    model, rounds = trees.fit_boosted(rows, ["a", "b"], "y", "valid", patience=5, stepSize=0.5)
    assert rounds > 10 and len(model.stages[-1].trees) == rounds


def test_cut_ensemble_equals_a_shorter_fit(rows):
    train = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    long, short = (GBTRegressor(labelCol="y", maxIter=n, subsamplingRate=0.8, seed=5).fit(train) for n in (8, 3))
    cut = trees.first_rounds(long, 3)
    want, got = (np.array(m.transform(train).select("prediction").toPandas()) for m in (short, cut))
    assert np.allclose(want, got)
    assert np.allclose(cut.featureImportances.toArray(), short.featureImportances.toArray())


def test_a_round_costs_no_cluster_job(spark, rows):
    spark.sparkContext.setJobGroup("boosting", "jobs of one fit")
    try:
        _, rounds = trees.fit_boosted(rows, ["a", "b"], "y", "valid", patience=40)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < rounds / 4
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_importances_are_shares_over_all_blocks(rows, monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 100)
    flat = rows.selectExpr("*", "1.0 as same")
    model = trees.fit_boosted(flat, ["a", "same", "b"], "y", "valid", patience=5)[0].stages[-1]
    assert {len(blocks) for blocks in model.trees} == {4}
    shares = model.featureImportances.toArray()
    assert shares.sum() == pytest.approx(1) and shares[1] == 0 and min(shares[0], shares[2]) > 0.05


def test_longer_fit_goes_on_from_its_trees(rows):
    grown = trees.fit_boosted(rows, ["a", "b"], "y", "valid", loss="absolute", patience=5)[0].stages[-1].trees
    whole = trees.fit_boosted(rows, ["a", "b"], "y", "valid", loss="absolute", patience=60)[0].stages[-1].trees
    assert min(len(grown), len(whole)) > 10
    for (a,), (b,) in zip(grown, whole):
        assert all(np.allclose(u, v) for u, v in zip(a, b))


def test_absolute_loss_reaches_every_row():
    # made-up rows, each five times
    rng = np.random.default_rng(2)
    x, y = np.repeat(rng.normal(size=(6, 50)), 5, axis=1), np.repeat(rng.uniform(0, 15, 50), 5)
    grown = trees.grow_block(x, y, [], 1500, "absolute", maxDepth=3, stepSize=0.05, subsamplingRate=0.8,
                             minInstancesPerNode=1, maxBins=32, seed=5)
    assert np.abs(y - sum(trees.tree_values(x, *tree[:3]) for tree in grown)).max() < 0.1


def test_a_settled_fit_adds_nothing():
    # made-up rows, each five times
    rng = np.random.default_rng(2)
    x, y = np.repeat(rng.normal(size=(6, 50)), 5, axis=1), np.repeat(rng.uniform(0, 15, 50), 5)
    *_, last = trees.grow_block(x, y, [], 1500, "absolute", maxDepth=3, stepSize=0.05, subsamplingRate=0.8,
                                minInstancesPerNode=1, maxBins=32, seed=5)
    assert not last[2].any()


def test_blocks_predict_like_one_ensemble_and_can_be_stored(rows, monkeypatch, tmp_path):
    def error(model):
        found = model.transform(rows).toPandas()
        return np.mean((found.prediction - found.y) ** 2)

    one = error(trees.fit_boosted(rows, ["a", "b"], "y", "valid", patience=20)[0])
    monkeypatch.setattr(trees, "BLOCK_ROWS", 160)
    model, _ = trees.fit_boosted(rows, ["a", "b"], "y", "valid", patience=20)
    model.save(str(tmp_path / "model"))
    assert error(PipelineModel.load(str(tmp_path / "model"))) == pytest.approx(error(model))
    assert one < 1 and error(model) < 2  # labels have a variance of about 20
