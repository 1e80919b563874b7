"""Trailing-window statistics over ordered series.

Frames count rows: the current row and its w - 1 predecessors; a statistic is
NULL until the frame holds w rows. A series' rows stay in one task;
use these for series whose length is bounded by a calendar (daily prices),
and the prefix-sum forms in ``segments`` for raw sample streams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from lodestar.functions.columns import interpolated_percentiles

PRICE_WIDTHS = list(range(1, 11)) + [20, 50, 100, 200]
STATISTICS = ["mean", "sum", "std", "var", "min", "max", "skew", "kurt", "autocorr"]


def _frame(by: list[str], order: str, w: int):
    return Window.partitionBy(*by).orderBy(order).rowsBetween(1 - w, 0)


def _frame_stats(x: np.ndarray, w: int) -> dict[str, np.ndarray]:
    """Each statistic of every trailing frame of ``w`` values; NaN where it has none."""
    out = {s: np.full(len(x), np.nan) for s in STATISTICS}
    if len(x) < w:
        return out
    frames = np.lib.stride_tricks.sliding_window_view(x, w)
    low, high, mean = frames.min(1), frames.max(1), frames.mean(1)
    at = slice(w - 1, None)
    out["mean"][at], out["sum"][at], out["min"][at], out["max"][at] = mean, frames.sum(1), low, high
    if w == 1:
        return out
    d = frames - mean[:, None]
    squares = np.where(low == high, 0.0, (d * d).sum(1))
    out["var"][at] = squares / (w - 1)
    out["std"] = np.sqrt(out["var"])
    varied = squares > 0
    out["autocorr"][at] = np.where(varied, 1.0, np.nan)
    m2 = np.where(varied, squares / w, np.nan)
    if w >= 3:
        out["skew"][at] = (d ** 3).mean(1) / m2 ** 1.5 * np.sqrt(w * (w - 1)) / (w - 2)
    if w >= 4:
        excess = (d ** 4).mean(1) / m2 ** 2 - 3
        out["kurt"][at] = ((w + 1) * excess + 6) * (w - 1) / ((w - 2) * (w - 3))
    # frames with a missing value compare as varied; they have no statistics at all
    out["autocorr"][np.isnan(out["mean"])] = np.nan
    return out


def rolling_stats(df: DataFrame, by: list[str], order: str, value: str, widths=PRICE_WIDTHS,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per (row, width): mean, sum, sample std and variance, min, max,
    bias-corrected skewness and kurtosis, and the self-correlation of the frame.

    Each series is one NumPy pass per width over its own rows, with moments taken
    around every frame's mean, so values far from zero keep their precision.
    A frame that holds a NULL or NaN has NULL statistics.
    """
    head = [*by, order, *(keep or [])]
    rows = df.select(*head, F.col(value).cast("double").alias("__x"))
    schema = StructType([rows.schema[c] for c in head] + [StructField("width", IntegerType())]
                        + [StructField(s, DoubleType()) for s in STATISTICS])

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        x = pdf["__x"].to_numpy(float)
        return pd.concat([pdf[head].assign(width=w, **_frame_stats(x, w)) for w in widths], ignore_index=True)

    return rows.groupBy(*by).applyInPandas(one_series, schema)


def rolling_quantiles(df: DataFrame, by: list[str], order: str, value: str, widths=(5, 20, 60),
                      keep: list[str] | None = None) -> DataFrame:
    """Interpolated quartiles, median and IQR over each trailing frame."""
    keep = keep or []
    cols = []
    for w in widths:
        fr = _frame(by, order, w)
        full = F.count(value).over(fr) == w
        qs = F.when(full, interpolated_percentiles(value, [0.25, 0.5, 0.75]).over(fr))
        cols.append(qs.alias(f"q{w}"))
    wide = df.select(*by, order, *keep, *cols)
    rows = [F.struct(F.lit(w).alias("width"), F.col(f"q{w}")[0].alias("q25"), F.col(f"q{w}")[1].alias("median"),
                     F.col(f"q{w}")[2].alias("q75"), (F.col(f"q{w}")[2] - F.col(f"q{w}")[0]).alias("iqr"))
            for w in widths]
    return wide.select(*by, order, *keep, F.explode(F.array(*rows)).alias("r")).select(*by, order, *keep, "r.*")


def rolling_slopes(df: DataFrame, by: list[str], order: str, value: str, x: str, widths=(10, 50),
                   keep: list[str] | None = None) -> DataFrame:
    """Least-squares slope of value, and of |value|, on x over each trailing frame."""
    keep = keep or []
    cols = []
    for w in widths:
        fr = _frame(by, order, w)
        full = F.count(value).over(fr) == w
        cols.append(F.struct(
            F.lit(w).alias("width"),
            F.when(full, F.regr_slope(F.col(value), F.col(x).cast("double")).over(fr)).alias("slope"),
            F.when(full, F.regr_slope(F.abs(F.col(value)), F.col(x).cast("double")).over(fr)).alias("abs_slope"))
            .alias(f"w{w}"))
    wide = df.select(*by, order, *keep, *cols)
    return (wide.select(*by, order, *keep, F.explode(F.array(*[F.col(f"w{w}") for w in widths])).alias("r"))
            .select(*by, order, *keep, "r.*"))
