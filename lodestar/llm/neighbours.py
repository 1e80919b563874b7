"""Nearest neighbours by inner product in a hierarchical k-means tree.

Every row lies in one leaf. A query walks the tree best bin first, by a priority
queue, and visits as many leaves as were needed on calibration queries to reach
the wanted recall against brute force, and more if those hold too few rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BRANCHES = 8
SAMPLE_ROWS = 20_000  # rows that the tree is fitted on
LEAF_SHARE = 0.04  # a leaf isn't divided below this share of them: smaller ones part near neighbours
CALIBRATION = 64  # queries whose true neighbours are found by brute force
RECALL = 0.97
BLOCK_ROWS = 4_096  # rows or queries compared at once


@dataclass
class Tree:
    """Nodes with their centre, children and, for leaves, number."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into, by nearest centre on every level."""
        out, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if not self.children[node]:
                out[own] = self.leaf[node]
            elif len(own):
                centres = self.centres[self.children[node]]
                near = (rows[own] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                todo += [(child, own[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray, leaves: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves in order of their centres' inner product with the query.

        More follow until they hold ``least`` rows, by the row counts ``sizes``.
        """
        near = self.centres @ query
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
                held += sizes.get(self.leaf[node], 0) if sizes else 0
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], child))
        return found


def fit_tree(rows: np.ndarray, rounds: int = 12) -> Tree:
    """Divide ``rows`` by k-means into BRANCHES parts, and those again, until leaves are small."""
    rng = np.random.default_rng(7)
    tree, leaves = Tree(np.zeros((1, rows.shape[1])), [[]], [0]), 0
    centres, todo = [rows.mean(axis=0) if len(rows) else tree.centres[0]], [(0, np.arange(len(rows)))]
    while todo:
        node, own = todo.pop()
        part = rows[own]
        distinct = np.unique(part, axis=0) if len(own) > LEAF_SHARE * len(rows) else part[:0]
        if len(distinct) <= BRANCHES:
            tree.leaf[node], leaves = leaves, leaves + 1
            continue
        means = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(rounds):
            near = (part @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)
            means = np.stack([part[near == k].mean(axis=0) if (near == k).any() else means[k] for k in range(BRANCHES)])
        near = (part @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)
        if np.bincount(near, minlength=BRANCHES).max() == len(own):
            tree.leaf[node], leaves = leaves, leaves + 1
            continue
        for k in range(BRANCHES):
            if (near == k).any():
                tree.children[node].append(len(centres))
                todo.append((len(centres), own[near == k]))
                centres.append(means[k])
                tree.children.append([])
                tree.leaf.append(-1)
    tree.centres = np.stack(centres)
    return tree


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null, zero or not finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return (rows.select("vec_id", vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)))


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def compare(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each query, ties to smaller ids; a query is no neighbour of itself.

    A matrix product finds those that can be among them. Its rounding depends on a vector's place, so these are
    scored again one by one: equal vectors have equal scores.
    """
    vectors, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()
    longest = np.sqrt((vectors * vectors).sum(axis=1).max())
    found = {"query_id": [], "vec_id": [], "score": []}
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        asked = _matrix(part["embedding"])
        for query, vector, rough in zip(part["vec_id"], asked, asked @ vectors.T):
            rough[ids == query] = -np.inf
            least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            near = np.flatnonzero((rough >= least - 1e-12 * longest * np.linalg.norm(vector)) & np.isfinite(rough))
            exact = (vectors[near] * vector).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            for name, values in zip(found, (np.full(len(order), query), ids[near][order], exact[order])):
                found[name].append(values)
    return pd.DataFrame({name: np.concatenate(values) for name, values in found.items()})


SCORED = "query_id long, vec_id long, score double"


def brute_force(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """True neighbours of a few queries: each partition's best, to be merged by ``top``."""
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield compare(queries, part, k)

    return rows.mapInPandas(search, SCORED)


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_for_recall(rows: DataFrame, queries: pd.DataFrame, tree: Tree, k: int) -> int:
    """Widen the number of visited leaves until the queries' neighbours are found."""
    truth = top(brute_force(rows, queries, k), k).join(rows, "vec_id").select("query_id", "embedding").toPandas()
    if truth.empty:
        return len(tree.leaf)
    home = tree.assign(_matrix(truth["embedding"]))
    vectors = dict(zip(queries["vec_id"], _matrix(queries["embedding"])))
    place = {q: {leaf: i for i, leaf in enumerate(tree.visit(v, len(tree.leaf)))} for q, v in vectors.items()}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(truth["query_id"], home)])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1])


def search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of every query: query_id, rank, vec_id, score.

    ``rows`` and ``queries`` are ``usable`` vectors of one length. Leaves are compared in
    blocks of rows and blocks of queries, so that copies of one vector, which
    no tree can divide, still spread over tasks.
    """
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(_matrix(sample["embedding"]))
    some = queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION).toPandas()
    visits = leaves_for_recall(rows, some, tree, k) if len(some) else 1
    shared = spark.sparkContext.broadcast(tree)

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                leaf = shared.value.assign(_matrix(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(leaf)], ["vec_id", "embedding", "leaf"])

    def route(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                leaves = [shared.value.visit(v, visits, sizes, k + 1) for v in _matrix(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(leaves, pa.list_(pa.int64()))],
                                                 ["vec_id", "embedding", "leaves"])

    placed = rows.mapInArrow(place, "vec_id long, embedding array<double>, leaf long")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    routed = (queries.mapInArrow(route, "vec_id long, embedding array<double>, leaves array<long>")
              .select("vec_id", "embedding", F.explode("leaves").alias("leaf")))

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # At most one row for each leaf of the tree, whose size the sample bounds.
    grid = F.broadcast(blocks(placed, "row_blocks").join(blocks(routed, "query_blocks"), "leaf"))
    salt = F.xxhash64("vec_id", F.lit(2))
    left = (routed.join(grid, "leaf").withColumn("query_block", F.pmod(salt, "query_blocks"))
            .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)))
            .select("leaf", "query_block", F.col("row_block").cast("long"), "vec_id", "embedding"))
    right = (placed.join(grid, "leaf").withColumn("row_block", F.pmod(salt, "row_blocks"))
             .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
             .select("leaf", F.col("query_block").cast("long"), "row_block", "vec_id", "embedding"))
    keys = ["leaf", "query_block", "row_block"]

    def meet(some_queries: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        if some_queries.empty or some_rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return compare(some_queries, some_rows, k)

    return top(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, SCORED), k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """Which vectors are most like each query? Queries are the rows whose id ``every`` divides."""
    rows = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search(rows, rows.where(F.col("vec_id") % every == 0), k)
