"""Per-segment transforms that need the whole ordered segment at once: the
Hilbert envelope, Hann smoothing, Fourier spectrum moments and exponentially
weighted means.

These are recurrences or transforms over a segment, which Spark's built-in
expressions cannot state, so they run as one grouped pandas function per
segment (Arrow batches, NumPy inside). Each group is one segment, so its size
is bounded by the segment length, not by the length of a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEG = ["run_id", "segment"]


def hilbert_envelope_of(x: np.ndarray) -> float:
    """Mean magnitude of the analytic signal (FFT, keep bin 0 and N/2, double the
    positive bins, zero the negative ones, invert)."""
    n = len(x)
    if n == 0:
        return float("nan")
    spec = np.fft.fft(x)
    h = np.zeros(n)
    h[0] = 1.0
    if n % 2 == 0:
        h[n // 2] = 1.0
        h[1:n // 2] = 2.0
    else:
        h[1:(n + 1) // 2] = 2.0
    return float(np.mean(np.abs(np.fft.ifft(spec * h))))


def hann_window(width: int) -> np.ndarray:
    """Symmetric Hann window h[j] = 0.5 - 0.5 cos(2 pi j / (w - 1)), normalised to sum 1."""
    if width == 1:
        return np.ones(1)
    j = np.arange(width)
    h = 0.5 - 0.5 * np.cos(2.0 * np.pi * j / (width - 1))
    return h / h.sum()


def hann_smooth_of(x: np.ndarray, width: int = 150) -> np.ndarray:
    """Zero-padded convolution with the normalised Hann window, as long as ``x``."""
    if len(x) == 0:
        return x.astype(float)
    start = (width - 1) // 2
    return np.convolve(x, hann_window(width))[start:start + len(x)]


def corrected_moments(v: np.ndarray) -> tuple[float, float, float]:
    """Sample variance and bias-corrected skewness and excess kurtosis."""
    n = len(v)
    if n < 2:
        return float("nan"), float("nan"), float("nan")
    m = v.mean()
    d = v - m
    m2 = float(np.mean(d ** 2))
    var = float(np.sum(d ** 2) / (n - 1))
    skew = kurt = float("nan")
    if m2 > 0 and n >= 3:
        m3 = float(np.mean(d ** 3))
        skew = m3 / m2 ** 1.5 * np.sqrt(n * (n - 1)) / (n - 2)
    if m2 > 0 and n >= 4:
        m4 = float(np.mean(d ** 4))
        kurt = ((n + 1) * (m4 / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return var, float(skew), float(kurt)


def spectrum_of(x: np.ndarray) -> tuple[float, float, float, float]:
    """Moments of the real part, and mean magnitude, of the DFT of the differenced signal."""
    if len(x) == 0:
        return (float("nan"),) * 4
    d = np.diff(x, prepend=x[0]).astype(float)
    spec = np.fft.fft(d)
    var, skew, kurt = corrected_moments(spec.real)
    return var, skew, kurt, float(np.mean(np.abs(spec)))


def ewma_mean_of(values: np.ndarray, span: int) -> float:
    """Mean over t of the adjusted exponentially weighted mean of values[..t]."""
    if len(values) == 0:
        return float("nan")
    return float(pd.Series(values).ewm(span=span, adjust=True).mean().mean())


def spectral_features(segs: DataFrame, hann_width: int = 150, spans=(300, 3000, 6000)) -> DataFrame:
    """One row per segment with the envelope, Hann mean, spectrum moments and
    EWMA means (spans default 300, 3000, 6000).

    The envelope, Hann smoothing and spectrum read x with NULL as 0; the EWMA
    skips NULL samples (they get no weight).
    """
    spans = list(spans)
    schema = ("run_id bigint, segment bigint, envelope double, hann_mean double, fft_var double, "
              "fft_skew double, fft_kurt double, mag_mean double, "
              + ", ".join(f"ewma_{s} double" for s in spans))

    def per_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seg_offset")
        raw = pdf["x"].to_numpy(dtype="float64", na_value=np.nan)
        filled = np.nan_to_num(raw, nan=0.0)
        present = raw[~np.isnan(raw)]
        var, skew, kurt, mag = spectrum_of(filled)
        row = {"run_id": int(pdf["run_id"].iloc[0]), "segment": int(pdf["segment"].iloc[0]),
               "envelope": hilbert_envelope_of(filled),
               "hann_mean": float(np.mean(hann_smooth_of(filled, hann_width))),
               "fft_var": var, "fft_skew": skew, "fft_kurt": kurt, "mag_mean": mag}
        for s in spans:
            row[f"ewma_{s}"] = ewma_mean_of(present, s)
        return pd.DataFrame([row])

    out = (segs.select(*SEG, "seg_offset", F.col("x").cast("double").alias("x"))
           .groupBy(*SEG).applyInPandas(per_segment, schema=schema))
    # NaN from NumPy (empty or constant input) means "no value": make it NULL
    cols = [c for c in out.columns if c not in SEG]
    return out.select(*SEG, *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) for c in cols])
