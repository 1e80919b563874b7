"""Boosted trees with validation stopping after a patience window.

MLlib runs several cluster jobs for every boosting round, which costs the same
for few rows as for many, and its own validation stop ends at the first round
that does not improve. Here the training rows are dealt into blocks, each block
grows its trees in one task, and the model is the mean of the blocks' ensembles:
every row is learned from, and a round costs no job. After each stretch of
rounds one distributed pass gives the validation error of every round. While
the best round lies within ``patience`` rounds of the end, all blocks go on from
the trees that they have. The model keeps the rounds up to the best one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkContext, keyword_only
from pyspark.ml import Model, PipelineModel
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000
MOST_BLOCKS = 32  # beyond them blocks grow instead, so that scoring a row costs the same for any input
TREE = "block int, round int, feature array<int>, threshold array<double>, leaf array<double>, gain array<double>"


def best_round(errors: list[float], patience: int) -> int:
    """Number of rounds (1-based) with the lowest error seen before ``patience``
    rounds pass without improvement."""
    best, best_i, since = float("inf"), 0, 0
    for i, e in enumerate(errors):
        if e < best:
            best, best_i, since = e, i, 0
        else:
            since += 1
            if since >= patience:
                break
    return best_i + 1


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """MLlib's ensemble cut to its first ``rounds`` trees."""
    gateway, jvm = SparkContext._active_spark_context._gateway, SparkContext._active_spark_context._jvm
    ml = jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(ml.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(jvm.double, rounds)
    for i, tree in enumerate(model._java_obj.trees()[:rounds]):
        trees[i] = tree
        weights[i] = float(model.treeWeights[i])
    return model._copyValues(GBTRegressionModel(ml.GBTRegressionModel(model.uid, trees, weights, model.numFeatures)))


def tree_values(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """What one tree adds to each column of ``x`` (features by rows, missing values infinite).
    Inner nodes are in heap order; rows up to the threshold go left."""
    node, row = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
    for _ in range(int(np.log2(len(leaf)))):
        node = 2 * node + 1 + (x[feature[node], row] > threshold[node])
    return leaf[node - len(feature)]


def feature_rows(columns: list[pd.Series]) -> np.ndarray:
    x = np.stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns])
    return np.where(np.isnan(x), np.inf, x)


def bin_edges(x: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds between all values of a feature, or between quantiles where it has more than ``bins``."""
    x = x[np.isfinite(x)]
    values = np.unique(x)
    if len(values) <= bins:
        return np.append((values[:-1] + values[1:]) / 2, values[-1:])
    return np.unique(np.quantile(x, np.linspace(0, 1, bins)[1:-1]))


def leaf_values(left: np.ndarray, node: np.ndarray, leaves: int, loss: str) -> np.ndarray:
    """The step that lowers the loss of each leaf's remainders most: their median, or the slope of
    their squared error; 0 for a leaf without rows."""
    n = np.bincount(node, minlength=leaves)
    if loss == "squared":
        return 2 * np.bincount(node, left, leaves) / np.maximum(n, 1)
    ordered, start = left[np.lexsort((left, node))], np.cumsum(n) - n
    low, high = (np.minimum(start + at, len(left) - 1) for at in (np.maximum(n - 1, 0) // 2, n // 2))
    return np.where(n > 0, (ordered[low] + ordered[high]) / 2, 0.0)


def grow_block(x: np.ndarray, y: np.ndarray, trees: list[tuple], rounds: int, loss: str, maxDepth: int, stepSize: float,
               subsamplingRate: float, minInstancesPerNode: int, maxBins: int, seed: int) -> Iterator[tuple]:
    """Boost ``rounds`` more trees after ``trees``: (feature, threshold, leaf, gain) of each. The first one
    also holds the median or mean label, from which boosting starts."""
    count, n = x.shape
    edges = [bin_edges(column, maxBins) for column in x]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x)])
    width = maxBins + 2
    cells = np.ascontiguousarray((codes + np.arange(count)[:, None] * width).T)
    limits = np.full((count, width), np.inf)
    for row, e in zip(limits, edges):
        row[:len(e)] = e
    start = np.median(y) if loss == "absolute" else y.mean()
    finest = np.spacing(np.float32(np.abs(y).max()))  # what is left below single precision is rounding
    total = sum((tree_values(x, *t[:3]) for t in trees), np.full(n, 0.0 if trees else start))
    inner = 2 ** maxDepth - 1
    for t in range(len(trees), len(trees) + rounds):
        chosen = np.flatnonzero(np.random.default_rng([seed, t]).random(n) < subsamplingRate)
        chosen = chosen if len(chosen) else np.arange(n)
        left = y[chosen] - total[chosen]
        left[np.abs(left) < finest] = 0
        # split by the remainders for either loss: by their signs, rows that are nearly right would outvote the others
        own, spread, node = cells[chosen], np.repeat(left, count), np.zeros(len(chosen), np.int64)
        feature, threshold, gain = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(count)
        for level in range(maxDepth):
            nodes = 2 ** level
            at = (own + (node * count * width)[:, None]).ravel()
            s, m = (np.bincount(at, w, nodes * count * width).reshape(nodes, count, width).cumsum(axis=2)
                    for w in (spread, None))
            rest_s, rest_m = s[:, :, -1:] - s, m[:, :, -1:] - m
            better = (s ** 2 / np.maximum(m, 1) + rest_s ** 2 / np.maximum(rest_m, 1)
                      - s[:, :, -1:] ** 2 / np.maximum(m[:, :, -1:], 1))
            better[np.minimum(m, rest_m) < max(minInstancesPerNode, 1)] = 0
            better = better.reshape(nodes, -1)
            best = better.argmax(axis=1)
            won = better[np.arange(nodes), best]
            split = won > 1e-9
            f, cut = best // width, np.where(split, best % width, width)
            here = slice(nodes - 1, 2 * nodes - 1)
            feature[here], threshold[here] = f, np.where(split, limits[f, best % width], np.inf)
            np.add.at(gain, f[split], won[split])
            node = 2 * node + (codes[f[node], chosen] > cut[node])
        leaf = stepSize * leaf_values(left, node, inner + 1, loss)
        total += tree_values(x, feature, threshold, leaf)
        yield feature, threshold, leaf if t else leaf + start, gain


class BoostedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` to rows with the feature columns ``inputs``. ``trees`` has for each round the tree of each
    block, as (feature, threshold, leaf, gain)."""

    inputs = Param(Params._dummy(), "inputs", "names of the feature columns")
    rounds = Param(Params._dummy(), "rounds", "each round's trees, one a block")

    @keyword_only
    def __init__(self, *, inputs: list[str] | None = None, rounds: list | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def trees(self) -> list[list[tuple]]:
        return [[tuple(map(np.array, tree)) for tree in blocks] for blocks in self.getOrDefault("rounds")]

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the error that all splits remove."""
        gain = np.sum([tree[3] for blocks in self.trees for tree in blocks], axis=0)
        return Vectors.dense(gain / gain.sum() if gain.sum() > 0 else gain)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            x = feature_rows(columns)
            return pd.Series(sum(tree_values(x, *tree[:3]) / len(blocks) for blocks in trees for tree in blocks))

        return dataset.withColumn("prediction", predict(*[F.col(c).cast("double") for c in self.getOrDefault("inputs")]))


def round_errors(valid: DataFrame, features: list[str], label: str, trees: list[list[tuple]], loss: str) -> list[float]:
    """The summed error on ``valid`` after each round."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = np.zeros(len(trees))
        for batch in batches:
            x, left = feature_rows([batch[c] for c in features]), batch[label].to_numpy(np.float64)
            for t, blocks in enumerate(trees):
                left = left - sum(tree_values(x, *tree[:3]) for tree in blocks) / len(blocks)
                errors[t] += np.abs(left).sum() if loss == "absolute" else (left ** 2).sum()
        yield pd.DataFrame({"errors": [errors]})

    return np.sum([r["errors"] for r in valid.mapInPandas(measure, "errors array<double>").collect()], axis=0).tolist()


def fit_boosted(rows: DataFrame, features: list[str], label: str, valid_col: str, loss: str = "squared",
                patience: int = 200, **params) -> tuple[PipelineModel, int]:
    """Fit a boosted regressor on rows where ``valid_col`` is false, stopping on the
    validation rows (``valid_col`` true) after ``patience`` rounds without gain.
    Without validation rows the model has ``patience`` rounds."""
    settings = dict(maxDepth=3, stepSize=0.05, subsamplingRate=0.8, minInstancesPerNode=1, maxBins=32, seed=5) | params
    columns = [F.col(c).cast("double").alias(c) for c in (*features, label)]
    rows = rows.filter(F.col(label).isNotNull()).select(
        *columns, F.col(valid_col).alias("__valid"), F.xxhash64(*rows.columns).alias("__hash")).persist()
    try:
        sizes = {r["__valid"]: r["count"] for r in rows.groupBy("__valid").count().collect()}
        only_valid = not sizes.get(False)  # a few rows can all fall to validation; then they are learned from
        blocks = min(-(-sizes.get(only_valid, 1) // BLOCK_ROWS), MOST_BLOCKS)
        # more partitions than blocks, since hashing puts several blocks into some
        train = rows.filter(F.col("__valid") == only_valid).withColumn(
            "__block", F.pmod("__hash", F.lit(blocks)).cast("int")).repartition(1 if blocks == 1 else 4 * blocks, "__block")
        valid = rows.filter("__valid")
        trees: list[list[tuple]] = []

        def grow(rounds: int) -> None:
            so_far = list(zip(*trees))

            def grow_one(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
                # in one order, whatever order the rows arrive in
                block = block.sort_values([*features, label])
                x, y = feature_rows([block[c] for c in features]), block[label].to_numpy()
                old = so_far[places[key[0]]] if so_far else []
                new = grow_block(x, y, list(old), rounds, loss, **settings)
                return pd.DataFrame([(key[0], t, *tree) for t, tree in enumerate(new)],
                                    columns=["block", "round", "feature", "threshold", "leaf", "gain"])

            found = train.groupBy("__block").applyInPandas(grow_one, TREE).collect()
            places.update({b: i for i, b in enumerate(sorted({r["block"] for r in found}))})
            stretch = [[None] * len(places) for _ in range(rounds)]
            for r in found:
                stretch[r["round"]][places[r["block"]]] = tuple(map(np.array, r[2:]))
            trees.extend(stretch)

        places: dict[int, int] = {}
        if only_valid or not sizes.get(True):
            grow(patience)
            rounds = patience
        else:
            grow(patience + max(patience // 4, 1))
            while (rounds := best_round(round_errors(valid, features, label, trees, loss), patience)) + patience > len(trees):
                grow(len(trees))
        kept = [[[part.tolist() for part in tree] for tree in blocks] for blocks in trees[:rounds]]
        return PipelineModel([BoostedModel(inputs=features, rounds=kept)]), rounds
    finally:
        rows.unpersist()
