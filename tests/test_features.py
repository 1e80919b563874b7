"""The segment feature table: one imputed, standardised row per labelled
segment, whose raw basic columns equal the segment statistics job."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar.plans import features as ft
from lodestar.plans import signal as sig


def test_feature_table_is_complete_and_standardised(spark, sf01):
    size = 1500
    table = ft.signal_feature_table(spark, sf01, size=size).toPandas()
    stats = sig.segment_stats(spark, sf01, size=size).filter(F.col("label").isNotNull()).toPandas()
    assert len(table) == len(stats) > 20
    feats = table.drop(columns=["run_id", "segment", "label"])
    assert feats.shape[1] == 142 and not feats.isna().any().any()
    assert np.allclose(feats.mean(), 0, atol=1e-9)
    stds = feats.std(ddof=0)
    assert ((np.abs(stds - 1) < 1e-9) | (stds == 0)).all(), stds[(np.abs(stds - 1) >= 1e-9) & (stds != 0)]


def test_columns_do_not_depend_on_the_segment_size(spark, sf01):
    short, long = (ft.feature_table(sig.load_segments(spark, sf01, n)) for n in (300, 2500))
    assert short.columns == long.columns


def test_raw_basic_features_equal_segment_stats(spark, sf01):
    size = 1500
    raw = ft.feature_table(sig.load_segments(spark, sf01, size)).select(
        "run_id", "segment", "mean", "std", "label").toPandas().sort_values(["run_id", "segment"])
    stats = sig.segment_stats(spark, sf01, size=size).select(
        "run_id", "segment", "mean", "std", "label").toPandas().sort_values(["run_id", "segment"])
    assert len(raw) == len(stats)
    for c in ("mean", "std", "label"):
        assert raw[c].to_numpy() == pytest.approx(stats[c].to_numpy(), nan_ok=True)


def test_features_by_direct_formulas():
    x = pd.Series(np.random.default_rng(9).integers(-700, 700, 12_000).astype(float))
    got = ft.segment_features(x.to_numpy())
    roll = {w: x.rolling(w) for w in (10, 400, 700, 1000, 6000)}
    first, stds = x[:10_000], roll[10].std().dropna()
    change = x.diff()[1:] / x.shift()[1:].where(x.shift()[1:] != 0)
    energy = (x ** 2).rolling(50).mean() / (x ** 2).rolling(1000).mean()
    want = {"mean": x.mean(), "std": x.std(), "sum": x.sum(), "change_rate": change.mean(), "max_to_min": x.max() / -x.min(),
            "count_big": (x.abs() > 500).sum(), "std_first_10000": first.std(), "min_last_10000": x[-10_000:].min(), "skew": x.skew(),
            "kurt": x.kurt(), "mad": (x - x.mean()).abs().mean(), "iqr": x.quantile(0.75) - x.quantile(0.25), "q999": x.quantile(0.999),
            "abs_q05": x.abs().quantile(0.05), "trimmed_mean": x.sort_values()[1200:-1200].mean(), "slope": np.polyfit(range(len(x)), x, 1)[0],
            "ewma_300": x.ewm(span=300).mean().mean(), "sta_lta_50_1000": energy.fillna(0).mean(), "rolling_mean_6000": roll[6000].mean().mean(),
            "rolling_std_400": roll[400].std().mean(), "band_high_400": roll[700].mean().mean() + 3 * roll[400].std().mean(),
            "rolling_std_1000": roll[1000].std().mean(), "q95_of_stds_10": stds.quantile(0.95), "std_of_means_1000": roll[1000].mean().std(ddof=0),
            "change_rate_of_stds_10": (stds.diff() / stds.shift()).mean()}
    for name, value in want.items():
        assert got[name] == pytest.approx(value, rel=1e-7, abs=1e-9), name
    assert np.isnan(got["mean_first_50000"]) and np.isnan(got["sta_lta_5000_100000"])
    assert all(np.isnan(v) for v in ft.segment_features(np.full(5, np.nan)).values())
