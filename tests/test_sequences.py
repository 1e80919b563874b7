"""Sequence windows and jittered segments against brute-force NumPy over a
small signal built here, with a repeated block, a dropout and a failure."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import sequences as sq


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    # made-up recordings: two runs with gaps in pos, one exact repeated block,
    # one dropout and one failure (the countdown jumps up) in run 7
    rng = np.random.default_rng(3)
    rows = []
    for run, n, jump in ((7, 1000, 430), (9, 350, None)):
        x = rng.integers(-40, 60, n)
        ttf = np.concatenate([np.linspace(5, 0.1, jump), np.linspace(9, 0.2, n - jump)]) if jump \
            else np.linspace(4, 1, n)
        for i in range(n):
            rows.append((run, 3 * i + 1, int(x[i]), float(np.float32(ttf[i]))))
    rows.append(rows[10])
    rows.append(rows[11])
    rows[500] = (rows[500][0], rows[500][1], None, rows[500][3])
    pdf = pd.DataFrame(rows, columns=["run_id", "pos", "acoustic_data", "time_to_failure"])
    folder = tmp_path_factory.mktemp("seq")
    spark.createDataFrame(pdf, "run_id bigint, pos bigint, acoustic_data smallint, time_to_failure float") \
        .coalesce(1).write.parquet(str(folder / "lab_signal.parquet"))
    clean = pdf.drop_duplicates(["run_id", "pos"]).sort_values(["run_id", "pos"])
    clean["offset"] = clean.groupby("run_id").cumcount()
    return str(folder), clean


def test_sample_windows_hold_the_preceding_samples(spark, tiny):
    data_dir, clean = tiny
    got = sq.sample_windows(spark, data_dir, size=100, per_run=5).toPandas()
    assert sorted(got.groupby("run_id").size().to_dict().items()) == [(7, 5), (9, 5)]
    for _, w in got.iterrows():
        run = clean[clean.run_id == w.run_id].set_index("offset")
        want = run.loc[w.end_offset - 99:w.end_offset, "acoustic_data"]
        assert [None if pd.isna(v) else int(v) for v in want] == [None if pd.isna(v) else int(v) for v in w.samples]
        assert w.target == pytest.approx(run.loc[w.end_offset, "time_to_failure"])


def test_sequence_features_match_numpy(spark, tiny):
    data_dir, clean = tiny
    got = sq.sequence_features(spark, data_dir, steps=3, length=100, per_run=2).toPandas()
    assert len(got) == 2 * 2 * 3
    for _, r in got.iterrows():
        run = clean[clean.run_id == r.run_id].set_index("offset")
        start = r.end_offset - 299 + 100 * r.step
        z = (run.loc[start:start + 99, "acoustic_data"].astype(float).to_numpy() - 5) / 3
        tenth = z[-10:]
        tenth = tenth[~np.isnan(tenth)]
        assert r.tenth_mean == pytest.approx(tenth.mean())
        assert r.tenth_std == pytest.approx(tenth.std())
        assert r.tenth_abs_q95 == pytest.approx(np.percentile(np.abs(tenth), 95))
        last = z[-1:]
        assert (np.isnan(last[0]) and pd.isna(r.hundredth_mean)) or r.hundredth_mean == pytest.approx(last[0])
        whole = z[~np.isnan(z)]
        assert r.step_max == pytest.approx(whole.max())
        q25, q75 = np.percentile(whole, [25, 75])
        assert r.step_iqr == pytest.approx(q75 - q25)
        m = whole - whole.mean()
        assert r.step_skew == pytest.approx((m ** 3).mean() / (m ** 2).mean() ** 1.5)
        assert r.target == pytest.approx(run.loc[r.end_offset, "time_to_failure"])


def test_jittered_segments_are_disjoint_and_inside_episodes(spark, tiny):
    data_dir, clean = tiny
    size = 100
    got = sq.segment_jittered(spark, data_dir, size=size).toPandas().sort_values(
        ["run_id", "episode", "segment"])
    # episodes: run 7 rows 0..429 and 430..999, run 9 rows 0..349
    assert got.groupby(["run_id", "episode"]).size().to_dict() == {(7, 0): 4, (7, 1): 5, (9, 0): 3}
    bounds = {(7, 0): (0, 430), (7, 1): (430, 1000), (9, 0): (0, 350)}
    for (run, ep), g in got.groupby(["run_id", "episode"]):
        lo, hi = bounds[(run, ep)]
        slack = (hi - lo) - len(g) * size
        prev_end = lo
        for _, r in g.iterrows():
            gap = r.start_offset - prev_end
            assert 0 <= gap <= slack / 10
            slack -= gap
            prev_end = r.start_offset + size
            assert prev_end <= hi
            rows = clean[(clean.run_id == run) & (clean.offset >= r.start_offset) & (clean.offset < prev_end)]
            x = rows.acoustic_data.dropna().astype(float)
            assert r["n"] == len(x) and r["mean"] == pytest.approx(x.mean()) and r["std"] == pytest.approx(x.std())
            assert r.label == pytest.approx(rows.time_to_failure.iloc[-1])


def test_ranges_are_cut_across_packed_arrays(spark):
    # made-up signal of 23 samples with dropouts, packed by fours
    signal = [(1, k, None if k % 6 == 5 else k * k, k / 2) for k in range(23)]
    clean = spark.createDataFrame(signal, "run_id long, offset long, acoustic_data int, time_to_failure double").repartition(3)
    starts = [0, 3, 4, 7, 16]
    ranges = spark.createDataFrame([(1, n, s) for n, s in enumerate(starts)], "run_id long, window int, start_offset long")
    for length in (1, 4, 7):
        got = sq.range_arrays(clean, ranges, ["run_id", "window"], length, chunk=4).orderBy("window").collect()
        assert [(r["samples"], r["target"]) for r in got] == [
            ([row[2] for row in signal[s:s + length]], signal[s + length - 1][3]) for s in starts]
