"""Rolling and per-segment tables that describe the signal as a movement: its size and changes at every
sample, its integrals, and its differences.

The feature tables have one definition for training segments of ``size`` samples and for landed test
segments of any length. Each segment is one group, handled with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.custom import null_for_nan, rolling_apply, segment_apply
from lodestar.operators.sliding import OrderStatistics, corrected_shape, sliding_moments, sliding_sums
from lodestar.plans.signal import SIZE, load_segments, load_signal
from lodestar.sources.tables import read_table

FRAME_WIDTHS = (1_000, 150_000)
KINEMATIC_WIDTHS = (10, 30, 50, 100, 150, 300, 500, 1000, 1500, 3000, 10000, 15000, 30000, 50000)
DIFFERENCE_WIDTHS = (1, 10, 30, 50, 100, 150, 300, 500, 1000, 1500, 3000, 5000, 10000, 15000, 30000, 50000)

AMPLITUDE = ["abs_min", "abs_max", "abs_mean", "abs_std", "q01", "q05", "q95", "q99", "abs_q01", "abs_q05",
             "abs_q95", "abs_q99", "mean_change", "change_rate"]

ROLLING_AMPLITUDE_SQL = """
WITH d AS (SELECT DISTINCT run_id, pos, CAST(acoustic_data AS INTEGER) AS x FROM lab_signal),
p AS (SELECT run_id, pos, width, x, abs(x) AS a, x - lag(x) OVER own AS step, lag(x) OVER own AS before
      FROM d, (SELECT unnest({widths}) AS width) WINDOW own AS (PARTITION BY run_id, width ORDER BY pos)),
r AS (SELECT run_id, pos, width, count(*) OVER f AS n, min(a) OVER f AS abs_min, max(a) OVER f AS abs_max, avg(a) OVER f AS abs_mean,
             stddev_samp(a) OVER f AS abs_std, quantile_cont(x, [0.01, 0.05, 0.95, 0.99]) OVER f AS q,
             quantile_cont(a, [0.01, 0.05, 0.95, 0.99]) OVER f AS aq, avg(step) OVER g AS mean_change,
             avg(CASE WHEN before <> 0 THEN step / before END) OVER g AS change_rate
      FROM p WINDOW f AS (PARTITION BY run_id, width ORDER BY pos ROWS BETWEEN width - 1 PRECEDING AND CURRENT ROW),
                    g AS (PARTITION BY run_id, width ORDER BY pos ROWS BETWEEN width - 2 PRECEDING AND CURRENT ROW))
SELECT run_id, pos, width, abs_min::DOUBLE AS abs_min, abs_max::DOUBLE AS abs_max, abs_mean, abs_std, q[1] AS q01, q[2] AS q05,
       q[3] AS q95, q[4] AS q99, aq[1] AS abs_q01, aq[2] AS abs_q05, aq[3] AS abs_q95, aq[4] AS abs_q99, mean_change, change_rate
FROM r WHERE n = width
"""


def frame_amplitude(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """The columns AMPLITUDE of every full frame of ``x``."""
    signal = rows["x"].to_numpy(float, na_value=np.nan)
    present = ~np.isnan(signal)
    x = np.where(present, signal, 0).astype(np.int64)
    size = np.abs(x)
    start = np.arange(len(x) - width + 1)
    end = start + width
    count = sliding_sums(present.astype(np.int64), width)
    n = np.where(count > 0, count, 1)
    total = sliding_sums(size, width)
    # Deviations from a whole number near the mean add up exactly; the remainder is small.
    near, over = np.divmod(total, n)
    squares = sliding_sums(size * size, width) - 2 * near * total + n * near * near - over * over / n
    out = {"abs_mean": np.where(count > 0, total / n, np.nan),
           "abs_std": np.where(count > 1, np.sqrt(np.maximum(squares, 0) / np.maximum(count - 1, 1)), np.nan)}
    by_value, by_size = OrderStatistics(x, present), OrderStatistics(size, present)
    out["abs_min"] = by_size.smallest(start, end, np.zeros_like(start))
    out["abs_max"] = by_size.smallest(start, end, np.maximum(count - 1, 0))
    for p in (1, 5, 95, 99):
        out[f"q{p:02}"] = by_value.quantile(start, end, count, p / 100)
        out[f"abs_q{p:02}"] = by_size.quantile(start, end, count, p / 100)
    # A change belongs to a frame if both its rows do.
    step, pair = np.diff(x), present[1:] & present[:-1]
    rated = pair & (x[:-1] != 0)
    rate = np.where(rated, step / np.where(x[:-1] == 0, 1, x[:-1]), 0).astype(np.longdouble)
    for name, values, valid in (("mean_change", np.where(pair, step, 0), pair), ("change_rate", rate, rated)):
        counted = sliding_sums(valid.astype(np.int64), width - 1) if width > 1 else np.zeros(len(start), np.int64)
        summed = sliding_sums(values, width - 1) if width > 1 else np.zeros(len(start))
        out[name] = np.where(counted > 0, summed / np.maximum(counted, 1), np.nan).astype(float)
    return pd.DataFrame(out)[AMPLITUDE]


def rolling_amplitude(spark: SparkSession, data_dir: str, widths: Sequence[int] = FRAME_WIDTHS) -> DataFrame:
    """How strong and how restless was the signal up to each sample? One row per sample and full trailing frame.

    Missing samples take a place in their frame but add nothing. ``custom.rolling_apply`` runs other functions over the same frames.
    """
    samples = load_signal(spark, data_dir).select("run_id", "pos", "offset", F.col("acoustic_data").alias("x"))
    return rolling_apply(samples, ["run_id"], ["pos"], widths, frame_amplitude, ", ".join(f"{c} double" for c in AMPLITUDE))


SEGMENT_APPLY_SQL = """
WITH d AS (SELECT DISTINCT run_id, pos, acoustic_data AS x, CAST(time_to_failure AS DOUBLE) AS ttf FROM lab_signal),
p AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1 AS place, count(*) OVER (PARTITION BY run_id) AS n FROM d)
SELECT run_id, (place - n % {size}) // {size} AS "window", avg(x) AS mean, min(x)::DOUBLE AS min, max(x)::DOUBLE AS max,
       quantile_cont(x, 0.5)::DOUBLE AS median, quantile_cont(x, 0.25)::DOUBLE AS q25, quantile_cont(x, 0.75)::DOUBLE AS q75, avg(ttf) AS label
FROM p WHERE place >= n % {size} GROUP BY 1, 2
"""


def end_aligned_windows(signal: DataFrame, size: int) -> DataFrame:
    """Samples with their ``window`` of ``size`` rows; the last one ends with its run, whose first rows may belong to none."""
    at = F.col("offset") - F.col("run_rows") % size
    return signal.where(at >= 0).withColumn("window", F.floor(at / size))


def window_summary(rows: pd.DataFrame) -> list[float]:
    """Mean, extremes, median and quartiles of the samples, and the mean countdown."""
    x = rows["acoustic_data"].dropna().to_numpy(float)
    if not len(x):
        return [np.nan] * 6 + [rows["time_to_failure"].mean()]
    return [x.mean(), x.min(), x.max(), *np.quantile(x, [0.5, 0.25, 0.75]), rows["time_to_failure"].mean()]


def apply_to_windows(spark: SparkSession, data_dir: str, size: int = 50, function=window_summary,
                     columns: str = "mean double, min double, max double, median double, q25 double, q75 double, label double") -> DataFrame:
    """What does a function of yours say about every window of the signal? One row per run and window.

    ``function`` gets a window's ``pos``, ``acoustic_data`` and ``time_to_failure`` in order, and returns a value for
    each of ``columns``.
    """
    windows = end_aligned_windows(load_signal(spark, data_dir), size).select(
        "run_id", "window", "pos", "acoustic_data", "time_to_failure")
    return segment_apply(windows, ["run_id", "window"], "pos", function, columns)


def all_segments(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    """Samples ``x`` of training and landed test segments, placed ``at``, with missing ones as 0."""
    x = F.coalesce("acoustic_data", F.lit(0)).cast("int").alias("x")
    train = load_segments(spark, data_dir, size).select(
        F.lit("train").alias("source"), F.concat_ws(":", "run_id", "segment").alias("segment_id"),
        F.col("seg_offset").cast("long").alias("at"), x, F.col("time_to_failure").alias("label"))
    test = read_table(spark, data_dir, "segment_samples").dropDuplicates(["seg_id", "pos"]).select(
        F.lit("test").alias("source"), F.col("seg_id").alias("segment_id"), F.col("pos").cast("long").alias("at"), x,
        F.lit(None).cast("double").alias("label"))
    return train.unionByName(test)


def describe_segments(segments: DataFrame, describe, columns: str) -> DataFrame:
    """Several rows for each segment: what ``describe`` makes of its samples, with the label of its last one."""
    schema = f"source string, segment_id string, {columns}, label double"
    names = [c.split()[0] for c in columns.split(", ")]

    def call(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        out = pd.DataFrame(list(describe(rows["x"].to_numpy(np.int64))), columns=names)
        out.insert(0, "source", keys[0])
        out.insert(1, "segment_id", keys[1])
        return out.assign(label=float(rows["label"].iloc[-1]))

    return null_for_nan(segments.groupBy("source", "segment_id").applyInPandas(call, schema), ["source", "segment_id"])


def movement(x: np.ndarray) -> dict[str, np.ndarray]:
    """The samples as acceleration, with their integrals by the trapezoid rule, which start at 0."""
    velocity = np.concatenate([[0], np.cumsum(x[1:] + x[:-1])])  # twice, so that it stays whole
    displacement = np.concatenate([[0], np.cumsum(velocity[1:] + velocity[:-1])])
    return {"acc": x.astype(float), "vel": velocity / 2, "disp": displacement / 4}


def spread_of(values: np.ndarray) -> list[float]:
    """Position, spread, shape, quantiles and trend of a series of values."""
    n = len(values)
    skew, kurt, (m2, *_) = corrected_shape(values)
    q = np.quantile(values, [0.5, 0.01, 0.05, 0.95, 0.99])
    at = np.arange(n) - (n - 1) / 2
    mean = values.mean()
    slope = (at * (values - mean)).sum() / (at * at).sum() if n > 1 else np.nan
    return [mean, q[0], values.min(), values.max(), values.sum(), np.sqrt(m2 * n / (n - 1)) if n > 1 else np.nan,
            skew, kurt, *q[1:], np.abs(values).mean(), slope]


def kinematic_rows(x: np.ndarray, widths: Sequence[int] = KINEMATIC_WIDTHS):
    for quantity, values in movement(x).items():
        yield [quantity, "value", 1, *spread_of(values)]
        for width, mean, squares in sliding_moments(values, widths):
            yield [quantity, "mean", width, *spread_of(mean)]
            yield [quantity, "std", width, *spread_of(np.sqrt(squares / (width - 1)))]


def kinematic_features(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """How does each segment move? Statistics of its acceleration, velocity and displacement, whole and smoothed.

    One row for each segment, quantity, kind (value, rolling mean or rolling standard deviation) and width that fits.
    """
    numbers = ["mean", "median", "min", "max", "sum", "std", "skew", "kurt", "q01", "q05", "q95", "q99", "abs_mean", "slope"]
    return describe_segments(all_segments(spark, data_dir, size), kinematic_rows,
                             ", ".join(["quantity string", "kind string", "width int", *(f"{c} double" for c in numbers)]))


def difference_rows(x: np.ndarray, widths: Sequence[int] = DIFFERENCE_WIDTHS):
    """Rolling means of changes are differences of two samples, so they are exact, and 0 where nothing changed."""
    before = np.concatenate([x[:1], x])  # the first change is 0
    for width in widths:
        if width > len(x):
            continue
        change = before[width:] - before[:-width]
        values = change / width
        skew, kurt, moments = corrected_shape(values, 7)
        real = np.fft.fft(values).real
        fft_skew, fft_kurt, (fft_m2, *_) = corrected_shape(real)
        n = len(values)
        sample = n / (n - 1) if n > 1 else np.nan
        yield [width, values.mean(), moments[0] * sample, skew, kurt, *moments, *np.quantile(values, [0.01, 0.09, 0.91, 0.99]),
               (change > 0).mean(), (change >= 0).mean(), fft_m2 * sample, fft_skew, fft_kurt]


def differenced_features(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """How does each segment change from sample to sample? Distribution, tails and spectrum, plain and smoothed.

    One row for each segment and width that fits; width 1 describes the changes themselves.
    """
    numbers = ["mean", "var", "skew", "kurt", *(f"moment{k}" for k in range(2, 8)), "q01", "q09", "q91", "q99",
               "share_up", "share_not_down", "fft_var", "fft_skew", "fft_kurt"]
    return describe_segments(all_segments(spark, data_dir, size), difference_rows,
                             ", ".join(["width int", *(f"{c} double" for c in numbers)]))
