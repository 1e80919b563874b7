"""The full segment feature table for time-to-failure models.

Every whole segment of every run is reduced to the 142 standard features, then missing or
non-finite values are replaced by the training mean and each feature is standardised by
its population std (a constant feature becomes 0).

The cut samples cross the network once, to the segments' tasks. There, one NumPy pass
computes all features of a segment; rolling means and deviations of all widths share their
partial frames.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import segments as sg
from lodestar.operators.custom import segment_apply
from lodestar.operators.sliding import corrected_shape, sliding_moments, sliding_sums
from lodestar.operators.spectral import ewma_mean_of, hann_smooth_of, hilbert_envelope_of
from lodestar.plans.signal import SIZE, load_segments
from lodestar.session import shared_dir

SEG = sg.SEG
MEAN_WIDTHS = (700, 1500, 3000, 6000)
BAND_WIDTHS = (700, 400)  # whose deviations set bands around the rolling mean of 700 samples
BAND = 3


def mean_or_none(values: np.ndarray) -> float:
    return float(values.mean()) if len(values) else np.nan


def relative_change(values: np.ndarray) -> float:
    """Mean change in proportion to the value before, where that isn't 0."""
    before = values[:-1]
    return mean_or_none(np.diff(values)[before != 0] / before[before != 0])


def slope(values: np.ndarray) -> float:
    at = np.arange(len(values)) - (len(values) - 1) / 2
    return float((at * values).sum() / (at * at).sum()) if len(values) > 1 else np.nan


def energy_ratio(x: np.ndarray, short: int, long: int) -> float:
    """Mean ratio of short-term to long-term energy; 0 before the first long frame and where nothing moves."""
    if long > len(x):
        return np.nan
    squares = x.astype(np.int64) ** 2
    near, far = sliding_sums(squares, short)[long - short:] / short, sliding_sums(squares, long) / long
    return float(np.divide(near, far, out=np.zeros(len(far)), where=far != 0).sum() / len(x))


def segment_features(samples: np.ndarray) -> dict[str, float]:
    """The standard features of one segment, in order; NaN where it is too short for one or has no samples.

    Missing samples are left out, but for the envelope, the smoothed mean and the energy ratios, which take them as 0.
    """
    filled = np.nan_to_num(samples)
    x = samples[~np.isnan(samples)]
    if not len(x):
        return dict.fromkeys(segment_features(np.zeros(1)), np.nan)
    size, n = np.abs(x), len(x)
    out = {"mean": x.mean(), "std": x.std(ddof=1) if n > 1 else np.nan, "max": x.max(), "min": x.min(), "sum": x.sum(),
           "mean_change": mean_or_none(np.diff(x)), "change_rate": relative_change(x),
           "abs_max": size.max(), "abs_min": size.min(), "abs_mean": size.mean(), "abs_std": size.std(ddof=1) if n > 1 else np.nan,
           "max_to_min": x.max() / abs(x.min()) if x.min() else np.nan, "max_minus_min": x.max() - abs(x.min()),
           "count_big": (size > 500).sum()}
    for width in sg.EDGE_WIDTHS:
        for edge, part in (("first", samples[:width]), ("last", samples[-width:])):
            part = part[~np.isnan(part)] if width <= len(samples) else part[:0]
            values = [part.mean(), part.std(ddof=1), part.min(), part.max(), relative_change(part)] if len(part) > 1 else [np.nan] * 5
            out |= zip([f"{name}_{edge}_{width}" for name in ("mean", "std", "min", "max", "change_rate")], values)
    skew, kurt, _ = corrected_shape(x)
    quarter, median, high_quarter = np.quantile(x, [0.25, 0.5, 0.75])
    tail = int(0.1 * n)
    out |= {"skew": skew, "kurt": kurt, "mad": np.abs(x - x.mean()).mean(), "median": median, "iqr": high_quarter - quarter,
            "trimmed_mean": np.sort(x)[tail:n - tail].mean(), "slope": slope(x), "abs_slope": slope(size)}
    out |= zip(["q001", "q01", "q05", "q95", "q99", "q999"], np.quantile(x, [0.001, 0.01, 0.05, 0.95, 0.99, 0.999]))
    out |= zip(["abs_q01", "abs_q05", "abs_q95", "abs_q99"], np.quantile(size, [0.01, 0.05, 0.95, 0.99]))
    out |= {"envelope": hilbert_envelope_of(filled), "hann_mean": hann_smooth_of(filled, 150).mean()}
    out |= {f"ewma_{span}": ewma_mean_of(x, span) for span in sg.EWMA_SPANS}
    out |= {f"sta_lta_{short}_{long}": energy_ratio(filled, short, long) for short, long in sg.STA_LTA_PAIRS}

    rolled = {width: (mean, np.sqrt(squares / (width - 1))) for width, mean, squares in sliding_moments(
        x, sorted({*MEAN_WIDTHS, *BAND_WIDTHS, *sg.ROLLING_WIDTHS}))}
    rolling = {width: [mean_or_none(v) for v in rolled.get(width, (x[:0], x[:0]))] for width in (*MEAN_WIDTHS, *BAND_WIDTHS, 1000)}
    out |= {f"rolling_mean_{width}": rolling[width][0] for width in MEAN_WIDTHS}
    for width in BAND_WIDTHS:
        middle, reach = rolling[700][0], BAND * rolling[width][1]
        out |= {f"rolling_std_{width}": rolling[width][1], f"band_high_{width}": middle + reach, f"band_low_{width}": middle - reach}
    out["rolling_std_1000"] = rolling[1000][1]
    names = ["mean", "std", "min", "max", "q01", "q05", "q95", "q99", "mean_change", "change_rate", "abs_max"]
    for width in sg.ROLLING_WIDTHS:
        for kind, v in zip(("means", "stds"), rolled.get(width, (x[:0], x[:0]))):
            values = [v.mean(), v.std(), v.min(), v.max(), *np.quantile(v, [0.01, 0.05, 0.95, 0.99]), mean_or_none(np.diff(v)),
                      relative_change(v), np.abs(v).max()] if len(v) else [np.nan] * len(names)
            out |= zip([f"{name}_of_{kind}_{width}" for name in names], values)
    return out


FEATURES = list(segment_features(np.zeros(1)))


def impute_and_scale(table: DataFrame, keys: list[str], keep: list[str]) -> DataFrame:
    """Replace NULL and non-finite feature values by the feature's mean, then
    standardise by its population std (0 where the std is 0 or undefined).
    The statistics are one aggregate row, applied as literals."""
    feats = [c for c in table.columns if c not in keys and c not in keep]
    finite = {c: F.when(~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) < float("inf")),
                        F.col(c).cast("double")) for c in feats}
    clean = table.select(*keys, *keep, *[finite[c].alias(c) for c in feats])
    stats = clean.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s"),
                                     F.avg(F.col(c).isNotNull().cast("double")).alias("known")).alias(c) for c in feats]).first()
    out = []
    for c in feats:
        m = stats[c]["m"] if stats[c]["m"] is not None else 0.0
        s = (stats[c]["s"] or 0.0) * (stats[c]["known"] or 0.0) ** 0.5  # filled-in means don't deviate
        s = s if s > 1e-12 * abs(m) else 0.0  # what rounding leaves of a constant
        filled = F.coalesce(F.col(c), F.lit(m))
        out.append((((filled - F.lit(m)) / F.lit(s)) if s else F.lit(0.0)).alias(c))
    return clean.select(*keys, *keep, *out)


def feature_table(segs: DataFrame) -> DataFrame:
    """Raw (unscaled) standard features and label of every segment in ``segs``."""
    def describe(rows: pd.DataFrame) -> list[float]:
        found = segment_features(rows["x"].to_numpy(float, na_value=np.nan))
        return [*map(float, found.values()), float(rows["time_to_failure"].iloc[-1])]

    return segment_apply(segs.select(*SEG, "seg_offset", "x", "time_to_failure"), SEG, "seg_offset", describe,
                         ", ".join(f"{c} double" for c in [*FEATURES, "label"]))


def signal_feature_table(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """The 142 standard features of every whole ``size``-sample segment of every run, with the label (the
    countdown at the segment's last sample), imputed with training means and standardised."""
    shared_dir(spark)
    raw = feature_table(load_segments(spark, data_dir, size)).where("label is not null").checkpoint()
    return impute_and_scale(raw, SEG, ["label"])
