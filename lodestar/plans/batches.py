"""Segments for models that are trained or made elsewhere: batches for recurrent networks, images for
convolutional ones, and scores by a foreign model."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.custom import batch_score, segment_apply
from lodestar.operators.ordering import distinct_by_key, global_position
from lodestar.plans.motion import end_aligned_windows
from lodestar.plans.signal import load_signal
from lodestar.session import run_dir, shared_dir
from lodestar.sources.sinks import write_keyed_csv
from lodestar.sources.tables import read_table

# The weights of a published formula for the countdown, as the content of a model file.
FORMULA = json.dumps({"base": 5, "std": [2, -5, 5], "mean": [0.5, 4.5], "big": [-1, 100], "above": 500}).encode()

BATCH_SCORE_SQL = """
SELECT seg_id, CASE WHEN count(*) > 1 THEN 5 + 2 * tanh(-(stddev_samp(x) - 5) / 5) + 0.5 * tanh(avg(x) - 4.5)
                                           - tanh(count(*) FILTER (WHERE abs(x) > 500) / 100) END AS time_to_failure
FROM (SELECT DISTINCT seg_id, pos, acoustic_data::INTEGER AS x FROM segment_samples) GROUP BY seg_id
"""


def landed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seg_id``, ``pos`` and ``x`` of the landed test segments; a repeated landing counts once."""
    return read_table(spark, data_dir, "segment_samples").dropDuplicates(["seg_id", "pos"]).select(
        "seg_id", "pos", F.col("acoustic_data").cast("int").alias("x"))


def load_formula(content: bytes) -> Callable[[list[np.ndarray]], list[float]]:
    """A model that scores a segment by tanh terms of its mean, spread and number of large samples."""
    w = json.loads(content)

    def predict(segments: list[np.ndarray]) -> list[float]:
        out = []
        for x in segments:
            std = x.std(ddof=1) if len(x) > 1 else np.nan
            out.append(w["base"] + w["std"][0] * np.tanh((std - w["std"][2]) / w["std"][1])
                       + w["mean"][0] * np.tanh(x.mean() - w["mean"][1])
                       + w["big"][0] * np.tanh((np.abs(x) > w["above"]).sum() / w["big"][1]))
        return out

    return predict


def batch_score_segments(spark: SparkSession, data_dir: str, model_path: str | None = None, load: Callable = load_formula,
                         batch_size: int = 100, out_path: str | None = None) -> DataFrame:
    """What does a model made elsewhere predict for every landed segment? Also written as a CSV for submission.

    The model's file, which may lie in any store that Spark reads, is handed to ``load`` (see ``custom.batch_score``).
    """
    model = FORMULA if model_path is None else spark.read.format("binaryFile").load(model_path).select("content").first()[0]
    scores = batch_score(landed_samples(spark, data_dir), "seg_id", "pos", "x", bytes(model), load, batch_size, "time_to_failure")
    path = write_keyed_csv(scores, out_path or run_dir(spark, "submission"))
    return spark.read.schema("seg_id string, time_to_failure double").option("header", True).option("emptyValue", "").csv(path)


def time_major_batches(spark: SparkSession, data_dir: str, chunk: int = 28, batch_size: int = 128) -> DataFrame:
    """All landed segments as padded batches whose first axis is time: one row per batch and step of ``chunk`` samples.

    A segment is padded with zeros to the longest one. Batches follow the segments' ids.
    """
    shared_dir(spark)
    samples = F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"].cast("double"))
    segments = landed_samples(spark, data_dir).groupBy("seg_id").agg(samples.alias("x")).checkpoint()
    steps = -(-(segments.agg(F.max(F.size("x"))).first()[0] or 0) // chunk)
    numbers = global_position(segments.select("seg_id"), ["seg_id"], out="number")
    filled = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(steps * chunk) - F.size("x")))
    cut = F.transform(F.sequence(F.lit(0), F.lit(max(steps, 1) - 1)), lambda k: F.struct(
        k.alias("step"), F.slice(filled, k * chunk + 1, F.lit(chunk)).alias("samples")))
    rows = segments.join(numbers, "seg_id").select("seg_id", "number", F.inline(cut))
    batches = rows.groupBy(F.floor(F.col("number") / batch_size).alias("batch"), "step").agg(
        F.array_sort(F.collect_list(F.struct("number", "seg_id", "samples"))).alias("all"))
    return batches.select("batch", "step", F.col("all.seg_id").alias("seg_ids"), F.col("all.samples").alias("samples"))


SEGMENT_DRIFT_SQL = """
WITH t AS (SELECT acoustic_data::INTEGER AS x FROM (SELECT DISTINCT run_id, pos, acoustic_data FROM lab_signal) WHERE acoustic_data IS NOT NULL),
s AS (SELECT DISTINCT seg_id, pos, acoustic_data::INTEGER AS x FROM segment_samples),
v AS (SELECT x FROM t UNION SELECT x FROM s),
c AS (SELECT v.x, sum(coalesce(n, 0)) OVER (ORDER BY v.x) / (SELECT count(*) FROM t) AS share
      FROM v LEFT JOIN (SELECT x, count(*) AS n FROM t GROUP BY x) h ON h.x = v.x),
own AS (SELECT seg_id, c.x, share, sum(coalesce(n, 0)) OVER (PARTITION BY seg_id ORDER BY c.x) / sum(n) OVER (PARTITION BY seg_id) AS own_share
        FROM (SELECT DISTINCT seg_id FROM s) i CROSS JOIN c LEFT JOIN (SELECT seg_id, x, count(*) AS n FROM s GROUP BY 1, 2) h USING (seg_id, x))
SELECT seg_id, count(*) AS samples, any_value(distance) AS distance,
       count(*) FILTER (WHERE x < (SELECT min(x) FROM t) OR x > (SELECT max(x) FROM t)) AS outside
FROM s JOIN (SELECT seg_id, max(abs(share - own_share)) AS distance FROM own GROUP BY seg_id) USING (seg_id) GROUP BY seg_id
"""


def segment_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed segments are unlike the recordings that models learn from? Their predictions may be held back.

    ``distance`` is the largest gap between a segment's and the recordings' shares of samples up to any value, and
    ``outside`` counts samples beyond all recorded ones. Samples have 16 bits, so both sides are compared by their
    counts of values: the recordings' table has 65,536 rows at any scale.
    """
    recorded = distinct_by_key(read_table(spark, data_dir, "lab_signal"), ["run_id", "pos"]).groupBy(
        F.col("acoustic_data").cast("int").alias("x")).agg(F.count("*").alias("n"))
    counts = spark.range(-2**15, 2**15).select(F.col("id").cast("int").alias("x")).join(recorded, "x", "left")
    upto = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("x"))
    shares = counts.select("x", upto.alias("upto"), (upto - F.coalesce("n", F.lit(0))).alias("below"),
                           F.sum("n").over(Window.partitionBy()).alias("all"))
    own = landed_samples(spark, data_dir).groupBy("seg_id", "x").agg(F.count("*").alias("n")).join(F.broadcast(shares), "x")
    order, segment = Window.partitionBy("seg_id").orderBy("x"), Window.partitionBy("seg_id")
    reached, whole = F.sum("n").over(order), F.sum("n").over(segment)
    # The gap is widest at one of the segment's values, or just before it.
    gap = F.greatest(F.abs(reached / whole - F.try_divide("upto", "all")), F.abs((reached - F.col("n")) / whole - F.try_divide("below", "all")))
    beyond = F.when((F.col("upto") == 0) | (F.col("below") == F.col("all")), F.col("n")).otherwise(0)
    return own.select("seg_id", "n", "all", gap.alias("gap"), beyond.alias("beyond")).groupBy("seg_id").agg(
        F.sum("n").alias("samples"), F.max("gap").alias("distance"), F.when(F.max("all") > 0, F.sum("beyond")).alias("outside"))


def resize_weights(pixels: int, cells: int) -> np.ndarray:
    """How much each of ``cells`` counts in each of ``pixels`` when a line is resized by linear interpolation."""
    at = np.clip((np.arange(pixels) + 0.5) * cells / pixels - 0.5, 0, cells - 1)
    low = np.minimum(np.floor(at).astype(int), max(cells - 2, 0))
    out = np.zeros((pixels, cells))
    out[np.arange(pixels), low] = 1 - (at - low)
    out[np.arange(pixels), np.minimum(low + 1, cells - 1)] += at - low
    return out


def segment_image_set(spark: SparkSession, data_dir: str, size: int = 30_000, height: int = 810, width: int = 37,
                      side: int = 50) -> DataFrame:
    """Each segment as a square grey image, all on one scale, with its mean countdown as the label.

    The first ``height * width`` samples, row by row, are resized to ``side`` by ``side`` pixels. Resizing is linear, so that the
    common scale can be applied afterwards: 0 is the smallest sample of all segments, 1 the largest.
    """
    shared_dir(spark)

    def image(rows: pd.DataFrame) -> list:
        matrix = rows["acoustic_data"].fillna(0).to_numpy(float)[:height * width].reshape(height, width)
        small = resize_weights(side, height) @ matrix @ resize_weights(side, width).T
        return [small.ravel().tolist(), matrix.min(), matrix.max(), rows["time_to_failure"].mean()]

    windows = end_aligned_windows(load_signal(spark, data_dir), size).select(
        "run_id", F.col("window").alias("segment"), "pos", "acoustic_data", "time_to_failure")
    images = segment_apply(windows, ["run_id", "segment"], "pos", image,
                           "pixels array<double>, low double, high double, label double").checkpoint()
    low, high = images.agg(F.min("low"), F.max("high")).first()
    scaled = F.transform("pixels", lambda p: (p - F.lit(low)) / F.lit(high - low)) if low != high else F.transform(
        "pixels", lambda p: F.lit(0.0))
    return images.select("run_id", "segment", scaled.alias("pixels"), "label")
