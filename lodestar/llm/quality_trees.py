"""Document quality by histogram gradient-boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents and flattened
into arrays, so that a whole Arrow batch walks all trees at once in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.words import by_bytes, key_remainder, text_bytes

# Characters whose share of the text is a statistic of its own.
CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "newline": b"\n",
    "stop": b".?",
    "exclamation": b"!",
    "comma": b",;:",
    "symbol": b"#*$%&<>@^~=+_\\",
    "bar": b"|",
    "bracket": b"()[]{}",
    "quote": b"\"'`",
    "slash": b"/-",
    "other_language": bytes(range(128, 256)),
}
STATISTICS = ("log_chars", "log_words", "mean_word", "distinct_words", "distinct_lines", "words_per_line",
              "capital_words", *CLASSES)


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of STATISTICS for each text; an empty text has zeros."""
    members = np.zeros((256, len(CLASSES)))
    for k, chars in enumerate(CLASSES.values()):
        members[list(chars), k] = 1
    counts = np.zeros((len(texts), 256))
    out = np.zeros((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        words = text.split()
        if not words:
            continue
        counts[i] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [line for line in text.split(b"\n") if line.strip()]
        capitals = sum(map(bytes.isupper, words))
        out[i, :7] = (np.log1p(len(text)), np.log1p(len(words)), len(text) / len(words),
                      len(set(words)) / len(words), len(set(lines)) / len(lines), len(words) / len(lines),
                      capitals / len(words))
    out[:, 7:] = counts @ members / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return out


@dataclass
class Trees:
    """Complete binary trees of one depth: inner nodes in heap order, then leaves."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        row, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        at = np.zeros((len(x), trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            at = 2 * at + 1 + (x[row, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, at - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, l2: float = 1.0, min_weight: float = 1.0) -> Trees:
    """Boost log-loss trees on histograms of at most ``bins`` quantile bins a column."""
    n, columns = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[1:-1])) for j in range(columns)]
    codes = np.stack([np.searchsorted(edges[j], x[:, j]) for j in range(columns)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((rounds, 2**depth - 1), np.int64),
                  np.full((rounds, 2**depth - 1), np.inf), np.zeros((rounds, 2**depth)))
    total = np.full(n, model.start)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            width = 2**level
            best = np.zeros(width)
            feature, cut = np.zeros(width, np.int64), np.full(width, bins)
            for j in range(columns):
                cell = node * bins + codes[:, j]
                left = [np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, weight)]
                right = [v[:, -1:] - v for v in left]
                whole = left[0][:, -1:] ** 2 / (left[1][:, -1:] + l2)
                gain = left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2) - whole
                gain[(left[1] < min_weight) | (right[1] < min_weight)] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best + 1e-9
                best = np.where(better, gain[np.arange(width), at], best)
                feature, cut = np.where(better, j, feature), np.where(better, at, cut)
            own = slice(width - 1, 2 * width - 1)
            model.feature[t, own] = feature
            model.threshold[t, own] = [edges[j][c] if c < len(edges[j]) else np.inf for j, c in zip(feature, cut)]
            node = 2 * node + (codes[np.arange(n), feature[node]] > cut[node])
        model.leaf[t] = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, weight, 2**depth) + l2)
        total += model.leaf[t][node]
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with their 0/1 label: those of lowest key hash.

    The sample of label rows is bounded, so it can be sent to every task.
    Labels other than 0 and 1, and null keys, are left out.
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("__label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "__label").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "__label")


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> Trees:
    """Train on at most ``rows`` labelled documents; only their statistics reach the Spark driver.

    Without any labelled document the model gives 0.5 to every text.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(document_statistics(text_bytes(batch))), pa.list_(pa.float64())),
                 batch.column(1)], ["x", "y"])

    sample = (labelled_sample(documents, labels, label, rows)
              .mapInArrow(measure, "x array<double>, y double").limit(2 * rows).toPandas())
    if sample.empty:
        return Trees(0.0, np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)))
    x = np.stack(sample["x"].to_numpy())
    order = np.lexsort((*x.T, sample["y"]))
    return fit_trees(x[order], sample["y"].to_numpy()[order])


def score_quality(documents: DataFrame, model: Trees, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with ``score``, the probability of label 1.

    Null and empty texts are scored by their (zero) statistics.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            scores = model.score(document_statistics(text_bytes(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], [*keep, "score"])

    schema = documents.select(*keep, F.lit(0.0).alias("score")).schema
    return documents.select(*keep, *(["text"] if "text" not in keep else [])).mapInArrow(score, schema)


def classify_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Which documents are worth training on? A quality score for every document.

    Labels are learned from four fifths of the keys; ``held_out`` marks the
    rest, on which accuracy can be measured.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(documents, labels.where(key_remainder("doc_id", 5) != 0))
    return score_quality(documents, model, ["doc_id"]).select(
        "doc_id", F.coalesce(key_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
