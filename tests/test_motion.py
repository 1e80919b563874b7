"""Rolling and per-segment movement features against direct formulas over short frames and segments."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frames import assert_frames_match, duck
from lodestar.operators import sliding
from lodestar.operators.custom import each_frame, rolling_apply
from lodestar.plans import motion
from lodestar.plans.signal import SEGMENT_STATS_SQL, load_signal

SIGNAL = "run_id long, pos long, acoustic_data short, time_to_failure float"


def close(got, want, tolerance: float = 1e-9) -> None:
    np.testing.assert_allclose(np.array(got, float), np.array(want, float), rtol=tolerance, atol=1e-12)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-9, 9)), min_size=1, max_size=40), st.integers(1, 12))
def test_order_statistics(values, width):
    present = np.array([v is not None for v in values])
    stats = sliding.OrderStatistics(np.array([v or 0 for v in values]), present)
    start = np.arange(max(len(values) - width + 1, 0))
    frames = [np.array([v for v in values[s:s + width] if v is not None]) for s in start]
    count = np.array([len(f) for f in frames], int)
    for p in (0, 0.05, 0.5, 0.99, 1):
        close(stats.quantile(start, start + width, count, p), [np.quantile(f, p) if len(f) else np.nan for f in frames])


def test_moments_keep_precision_far_from_zero():
    rng = np.random.default_rng(1)
    values = 1e9 + rng.integers(0, 5, 5000).cumsum()
    for width, mean, squares in sliding.sliding_moments(values, [1, 2, 7, 1000, 4999, 5001]):
        frames = np.lib.stride_tricks.sliding_window_view(values, width)
        close(mean, frames.mean(1))
        close(squares, ((frames - 1e9 - (frames - 1e9).mean(1)[:, None]) ** 2).sum(1), 1e-8)
    assert all((s == 0).all() for _, _, s in sliding.sliding_moments(np.full(100, 0.1), [3, 50]))


def odd_signal(spark):
    # Made-up runs with gaps, repeated rows, missing samples, zeros and one run that is shorter than a frame.
    rng = random.Random(5)
    rows = []
    for run, length in ((1, 400), (2, 6), (3, 40)):
        for pos in range(length):
            x = None if rng.random() < 0.1 else rng.choice([0, 0, 3, -4, 5400, rng.randint(-9, 9)])
            rows += [(run, 3 * pos, x, None if pos % 7 == 0 else float(length - pos))] * rng.choice([1, 1, 2])
    rows += [(4, pos, None, None) for pos in range(30)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SIGNAL)


def test_rolling_amplitude_in_overlapping_blocks(spark, tmp_path):
    def brute(x: np.ndarray) -> list[float]:
        here = x[~np.isnan(x)]
        if not len(here):
            return [np.nan] * 14
        step, size = np.diff(x), np.abs(here)
        rate = step[x[:-1] != 0] / x[:-1][x[:-1] != 0]
        changes = [v[~np.isnan(v)].mean() if (~np.isnan(v)).any() else np.nan for v in (step, rate)]
        quantiles = [q for v in (here, size) for q in np.quantile(v, [0.01, 0.05, 0.95, 0.99])]
        return [size.min(), size.max(), size.mean(), size.std(ddof=1) if len(here) > 1 else np.nan, *quantiles, *changes]

    odd_signal(spark).write.parquet(f"{tmp_path}/lab_signal.parquet")
    samples = load_signal(spark, str(tmp_path)).selectExpr("run_id", "pos", "offset", "acoustic_data as x")
    columns = ", ".join(f"{c} double" for c in motion.AMPLITUDE)
    own = each_frame("x", brute, motion.AMPLITUDE)
    got, want = (rolling_apply(samples, ["run_id"], ["pos"], [1, 7, 25], f, columns, block=32).toPandas()
                 .sort_values(["run_id", "pos", "width"]).reset_index(drop=True) for f in (motion.frame_amplitude, own))
    assert len(got) == sum(max(n - w + 1, 0) for n in (400, 6, 40, 30) for w in (1, 7, 25))
    pd.testing.assert_frame_equal(got, want, rtol=1e-9)


def test_rolling_amplitude_matches_sql(spark, sf001):
    assert_frames_match(motion.rolling_amplitude(spark, sf001, [50, 3000]), motion.ROLLING_AMPLITUDE_SQL.format(widths=[50, 3000]),
                        sf001, ["run_id", "width", "pos"], min_rows=1000)


def test_windows_end_with_their_run(spark, sf001, tmp_path):
    key = ["run_id", "window"]
    assert_frames_match(motion.apply_to_windows(spark, sf001), motion.SEGMENT_APPLY_SQL.format(size=50), sf001, key, min_rows=100)
    odd_signal(spark).write.parquet(f"{tmp_path}/lab_signal.parquet")
    rows = motion.apply_to_windows(spark, str(tmp_path), 30, lambda w: [len(w), int(w["pos"].iloc[-1])], "n long, last long").collect()
    assert {(r["run_id"], r["window"]): (r["n"], r["last"]) for r in rows} == {
        **{(1, k): (30, 3 * (400 - 30 * (12 - k) - 1)) for k in range(13)}, (3, 0): (30, 117), (4, 0): (30, 29)}


def segment_values(x: np.ndarray) -> dict:
    velocity = np.concatenate([[0.0], np.cumsum((x[1:] + x[:-1]) / 2)])
    return {"acc": x, "vel": velocity, "disp": np.concatenate([[0.0], np.cumsum((velocity[1:] + velocity[:-1]) / 2)])}


def test_kinematic_rows():
    x = np.random.default_rng(2).integers(-9, 9, 120)
    got = {tuple(row[:3]): row[3:] for row in motion.kinematic_rows(x, [10, 50, 500])}
    want = {}
    for quantity, values in segment_values(x.astype(float)).items():
        series = {("value", 1): values}
        for w in (10, 50):
            frames = np.lib.stride_tricks.sliding_window_view(values, w)
            series |= {("mean", w): frames.mean(1), ("std", w): frames.std(1, ddof=1)}
        for (kind, w), v in series.items():
            s = pd.Series(v)
            want[quantity, kind, w] = [s.mean(), s.median(), s.min(), s.max(), s.sum(), s.std(), s.skew(), s.kurt(),
                                       *s.quantile([0.01, 0.05, 0.95, 0.99]), s.abs().mean(), np.polyfit(np.arange(len(v)), v, 1)[0]]
    assert got.keys() == want.keys()
    for key in want:
        np.testing.assert_allclose(got[key], want[key], rtol=1e-6, atol=1e-8, err_msg=str(key))


def test_difference_rows():
    x = np.repeat(np.random.default_rng(3).integers(-3, 3, 60), 3)
    d = pd.Series(x).diff().fillna(0)
    got = {row[0]: row[1:] for row in motion.difference_rows(x, [1, 10, 50, 500])}
    assert got.keys() == {1, 10, 50}
    for width, row in got.items():
        v = d.rolling(width).mean().dropna()
        v = v.where(v.abs() > 1e-12, 0)
        real = pd.Series([sum(b * np.cos(2 * np.pi * k * t / len(v)) for t, b in enumerate(v)) for k in range(len(v))])
        want = [v.mean(), v.var(), v.skew(), v.kurt(), *[((v - v.mean()) ** k).mean() for k in range(2, 8)],
                *v.quantile([0.01, 0.09, 0.91, 0.99]), (v > 1e-9).mean(), (v > -1e-9).mean(), real.var(), real.skew(), real.kurt()]
        np.testing.assert_allclose(row, want, rtol=1e-6, atol=1e-9, err_msg=str(width))


@pytest.mark.parametrize("job", [motion.kinematic_features, motion.differenced_features])
def test_feature_tables(spark, sf001, job):
    got = job(spark, sf001, size=500).toPandas()
    key = [c for c in ("source", "segment_id", "quantity", "kind", "width") if c in got]
    assert not got.duplicated(key).any()
    con = duck(sf001)
    assert set(got[got.source == "test"].segment_id) == {r[0] for r in con.execute("SELECT DISTINCT seg_id FROM segment_samples").fetchall()}
    assert got[got.source == "test"].label.isna().all()
    train = got[got.source == "train"].drop_duplicates("segment_id").set_index("segment_id").label
    want = con.execute(SEGMENT_STATS_SQL.format(size=500)).df()
    assert len(want) == len(train) > 0
    for r in want.itertuples():
        np.testing.assert_equal(train[f"{r.run_id}:{r.segment}"], r.label)
