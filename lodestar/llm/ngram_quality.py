"""Quality rules: fixed limits on repetition and length, then a calibrated
logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.quality_trees import labelled_sample
from lodestar.llm.words import WordHashes, by_bytes, key_remainder, shingle_hashes, text_bytes

BITS = 15  # each of the four n-gram kinds has 2**BITS buckets
KINDS = 4

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5

RULES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
         "n_repeat_words": pa.int64()}


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more."""
    if len(words) <= width:
        return 0
    runs = shingle_hashes(words, width)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(words) + 1, np.int64)
    for side in (order[1:][same], order[:-1][same]):
        again[side] = 1
    covered = np.cumsum(again)[:len(words)]
    covered[width:] -= covered[:-width].copy()
    return int(np.count_nonzero(covered))


def rule_statistics(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """The values of RULES for one text."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(letters.sum() - letters[128:192].sum() - letters[9:14].sum() - letters[32])
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), chars, int(letters[list(b"#*$%&|<>")].sum()), len(lines) - len(set(lines)),
            repeated_words(hashes))


def ngram_buckets(text: bytes, hashes: np.ndarray) -> list[np.ndarray]:
    """Buckets of single words, word pairs, and character pairs and fours."""
    shift = np.uint64(64 - BITS)
    out = [shingle_hashes(hashes, n) * np.uint64(0xD6E8FEB86659FD93) >> shift if len(hashes) >= n
           else np.zeros(0, np.uint64) for n in (1, 2)]
    chars = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = chars[:-1] << np.uint32(8) | chars[1:]
    fours = pairs[:-2] << np.uint32(16) | pairs[2:]
    return [*out, *(v * np.uint32(2654435761) >> np.uint32(32 - BITS) for v in (pairs, fours))]


@dataclass
class NgramModel:
    """Mean bucket weights of each n-gram kind, summed, then scaled to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: bytes, hashes: np.ndarray) -> float:
        raw = sum(float(w[b].mean()) for w, b in zip(self.weights, ngram_buckets(text, hashes)) if len(b))
        return float(1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -40, 40))))


def _descend(x: tuple[np.ndarray, np.ndarray, np.ndarray], y: np.ndarray, steps: int, l2: float) -> np.ndarray:
    """Logistic regression on sparse rows (row, column, value) by Adam."""
    row, column, value = x
    w, first, second = (np.zeros(KINDS << BITS) for _ in range(3))
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.bincount(row, value * w[column], len(y))))
        slope = np.bincount(column, value * (p - y)[row], len(w)) / len(y) + l2 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.5 * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w


def _calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw sums into probabilities, by Newton steps on smoothed labels."""
    goal = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    design, at = np.stack([raw, np.ones(len(raw))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -40, 40)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, design.T @ (p - goal) + 1e-3 * (at - [1, 0])), -2, 2)
    return float(at[0]), float(at[1])


def fit_ngrams(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 4_000,
               steps: int = 120, l2: float = 1e-7) -> NgramModel:
    """Train on at most ``rows`` labelled documents; every fifth only calibrates.

    The sample's bucket shares reach the Spark driver, at most ``rows`` times
    the number of buckets. Without labelled documents every probability is 1.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in by_bytes(batches):
            at, share = [], []
            for text in text_bytes(batch):
                found = [np.unique(b, return_counts=True) for b in ngram_buckets(text, known.of(text.split()))]
                at.append(np.concatenate([b.astype(np.int32) + (k << BITS) for k, (b, _) in enumerate(found)]))
                share.append(np.concatenate([(n / max(n.sum(), 1)).astype(np.float32) for _, n in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in at]), pa.array([v.tobytes() for v in share]), batch.column(1)],
                ["at", "share", "y"])

    sample = (labelled_sample(documents, labels, label, rows)
              .mapInArrow(measure, "at binary, share binary, y double").limit(2 * rows).toPandas())
    if sample.empty:
        return NgramModel(np.zeros((KINDS, 1 << BITS), np.float32), 0.0, 40.0)
    sample = sample.sort_values(["at", "share", "y"], ignore_index=True)
    column = [np.frombuffer(v, np.int32) for v in sample["at"]]
    value, y = np.concatenate([np.frombuffer(v, np.float32) for v in sample["share"]]), sample["y"].to_numpy()
    row, column = np.repeat(np.arange(len(y)), list(map(len, column))), np.concatenate(column)
    aside = np.arange(len(y)) % 5 == 4
    learn = ~aside[row]
    w = _descend((row[learn], column[learn], value[learn]), np.where(aside, 0.5, y), steps, l2)
    raw = np.bincount(row, value * w[column], len(y))
    slope, offset = _calibrate(raw[aside], y[aside]) if aside.any() else (1.0, 0.0)
    return NgramModel(w.reshape(KINDS, -1).astype(np.float32), slope, offset)


def apply_rules(documents: DataFrame, model: NgramModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, its RULES values and its probability of good quality.

    Null and empty texts have no words and are scored by the model's offset.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = WordHashes(), weights.value
        for batch in by_bytes(batches, "__text"):
            rows = []
            for text in text_bytes(batch, "__text"):
                words = text.split()
                hashes = known.of(words)
                rows.append((*rule_statistics(text, words, hashes), own.score(text, hashes)))
            values = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(v, t) for v, t in zip(values, [*RULES.values(), pa.float64()]))],
                [*keep, *RULES, "probability"])

    schema = documents.select(*keep, *(F.lit(0).cast("long").alias(c) for c in RULES),
                              F.lit(0.0).alias("probability")).schema
    return documents.select(*keep, F.col("text").alias("__text")).mapInArrow(score, schema)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and by how much? One row a document.

    ``base_failed`` marks texts that are too short or repeat themselves; the
    others are kept if the model finds them probably good.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_ngrams(documents, labels.where(key_remainder("doc_id", 5) != 0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (apply_rules(documents, model, ["doc_id"]).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY)))
