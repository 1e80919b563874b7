"""Signal jobs against DuckDB statements of the same results, at a segment size
that gives many whole segments at this scale, plus the published golden values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match
from lodestar.plans import signal as sig

SIZE = 1000
KEY = ["run_id", "segment"]


@pytest.mark.parametrize("job,sql,key,extra", [
    (sig.segment_stats, sig.SEGMENT_STATS_SQL, KEY, {}),
    (sig.segment_amplitude, sig.SEGMENT_AMPLITUDE_SQL, KEY, {"big": 500}),
    (sig.segment_quantiles, sig.SEGMENT_QUANTILES_SQL, KEY + ["p"], {}),
    (sig.segment_shape, sig.SEGMENT_SHAPE_SQL, KEY, {}),
    (sig.segment_change_trend, sig.SEGMENT_CHANGE_TREND_SQL, KEY, {}),
    (sig.threshold_features, sig.THRESHOLD_FEATURES_SQL, KEY + ["threshold"], {}),
    (sig.local_peaks, sig.LOCAL_PEAKS_SQL, KEY, {}),
    (sig.formula_score, sig.FORMULA_SCORE_SQL, KEY, {}),
    (sig.signal_feature_cache, sig.SIGNAL_FEATURE_CACHE_SQL, KEY, {}),
])
def test_segment_jobs_match_sql(spark, sf01, job, sql, key, extra):
    assert_frames_match(job(spark, sf01, size=SIZE), sql.format(size=SIZE, **extra), sf01, key, min_rows=50)


def test_segment_stats_on_odd_rows(spark, odd):
    assert_frames_match(sig.segment_stats(spark, odd, size=SIZE), sig.SEGMENT_STATS_SQL.format(size=SIZE),
                        odd, KEY, min_rows=50)


@pytest.mark.parametrize("job,sql,key,fmt", [
    (sig.segment_edges, sig.SEGMENT_EDGES_SQL, KEY + ["edge", "width"], {}),
    (sig.sta_lta, sig.STA_LTA_SQL, KEY + ["short", "long"], {}),
    (sig.segment_rolling_summary, sig.SEGMENT_ROLLING_SUMMARY_SQL, KEY + ["kind", "width"], {}),
    (sig.formula_rank, sig.FORMULA_RANK_SQL, ["candidate"], {}),
    (sig.rank_correlations, sig.RANK_CORRELATIONS_SQL, ["feature"], {}),
    (sig.regression_error_report, sig.REGRESSION_ERROR_REPORT_SQL, ["rows"], {}),
    (sig.segment_linear_regression, sig.SEGMENT_LINEAR_REGRESSION_SQL, ["term"], {}),
    (sig.union_tagged, sig.UNION_TAGGED_SQL, ["tag", "id"], {}),
])
def test_more_segment_jobs_match_sql(spark, sf01, job, sql, key, fmt):
    # windows up to 100,000 wide need long segments; 1,000 rows keep the short pairs meaningful
    assert_frames_match(job(spark, sf01, size=SIZE), sql.format(size=SIZE, **fmt), sf01, key, rel=1e-6, min_rows=1)


def test_signal_to_image_matches_sql(spark, sf01):
    assert_frames_match(sig.signal_to_image(spark, sf01, size=SIZE, side=30),
                        sig.SIGNAL_TO_IMAGE_SQL.format(size=SIZE, side=30), sf01, KEY, min_rows=50)


def test_overlapping_segments_match_sql(spark, sf01):
    assert_frames_match(sig.segment_overlapping(spark, sf01, size=SIZE, shifts=8),
                        sig.SEGMENT_OVERLAPPING_SQL.format(size=SIZE, stride=SIZE // 8), sf01,
                        ["run_id", "start"], min_rows=400)


def test_overlapping_with_uneven_stride(spark, sf01):
    assert_frames_match(sig.segment_overlapping(spark, sf01, size=1000, shifts=3),
                        sig.SEGMENT_OVERLAPPING_SQL.format(size=1000, stride=333), sf01,
                        ["run_id", "start"], min_rows=200)


def test_assign_folds_matches_sql_and_balances(spark, sf01):
    got = sig.assign_folds(spark, sf01, size=SIZE)
    assert_frames_match(got, sig.ASSIGN_FOLDS_SQL.format(size=SIZE, k=5), sf01, KEY, min_rows=50)
    sizes = [r["count"] for r in got.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("job,sql,key", [
    (sig.signal_ingest, sig.SIGNAL_INGEST_SQL, ["run_id", "pos"]),
    (sig.split_episodes, sig.SPLIT_EPISODES_SQL, ["run_id", "episode"]),
    (sig.integrate_signal, sig.INTEGRATE_SIGNAL_SQL, ["run_id", "pos"]),
    (sig.change_points, sig.CHANGE_POINTS_SQL, ["run_id", "pos"]),
    (sig.target_mean_lookup, sig.TARGET_MEAN_LOOKUP_SQL, ["seg_id"]),
])
def test_whole_run_jobs_match_sql(spark, odd, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key, min_rows=5)


def test_blocked_numbering_equals_single_block(spark, odd):
    """Tiny blocks (many per run) give the same offsets, episodes and integrals as one block."""
    small = sig.ingest_signal(spark, odd, block=64).orderBy("run_id", "pos").toPandas()
    large = sig.ingest_signal(spark, odd).orderBy("run_id", "pos").toPandas()
    assert small.equals(large)
    a = sig.integrate_signal(spark, odd, block=100).orderBy("run_id", "pos").toPandas()
    b = sig.integrate_signal(spark, odd).orderBy("run_id", "pos").toPandas()
    assert np.allclose(a["displacement"], b["displacement"])


GOLDEN = [4, -2, 7, 0, 3, 3, -9, 12, 5, 1]


def _golden_segments(spark):
    rows = [(1, i, v, float(10 - i)) for i, v in enumerate(GOLDEN)]
    lab = spark.createDataFrame(rows, "run_id bigint, pos bigint, acoustic_data smallint, time_to_failure float")
    from lodestar.operators import segments as sg
    return sg.cut_segments(sg.clean_signal(lab), 10)


def test_golden_values(spark):
    from lodestar.operators import segments as sg
    from lodestar.operators.spectral import spectral_features
    segs = _golden_segments(spark)
    sh = sg.shape(segs).first()
    assert sh["skew"] == pytest.approx(-0.462522, abs=1e-6)
    assert sh["kurt"] == pytest.approx(1.573155, abs=1e-6)
    assert sh["mad"] == pytest.approx(3.92)
    assert sh["trimmed"] == pytest.approx(2.625)
    assert [sh[f"moment{k}"] for k in (2, 3, 4)] == pytest.approx([28.04, -57.912, 2629.5152])
    ct = sg.change_trend(segs).first()
    assert ct["mean_change"] == pytest.approx(-0.333333, abs=1e-6)
    assert ct["change_rate"] == pytest.approx(-1.839583, abs=1e-6)
    assert ct["slope"] == pytest.approx(0.121212, abs=1e-6)
    q = {r["p"]: r["q"] for r in sg.quantiles(segs, [0.05, 0.25, 0.5, 0.75, 0.95]).collect()}
    assert [q[p] for p in (0.05, 0.25, 0.5, 0.75, 0.95)] == pytest.approx([-5.85, 0.25, 3, 4.75, 9.75])
    r = sg.sta_lta(segs, [(2, 4)]).first()
    assert r["mean_ratio"] == pytest.approx(0.743015, abs=1e-6)
    sp = spectral_features(segs, hann_width=4, spans=[3]).first()
    assert sp["envelope"] == pytest.approx(6.906758, abs=1e-6)
    assert sp["hann_mean"] == pytest.approx(np.mean([2, 1, 2.5, 3.5, 1.5, 3, -3, 1.5, 8.5, 3]))
    e = [4, 0, 4, 1.866667, 2.451613, 2.730159, -3.181102, 4.439216, 4.720157, 2.858260]
    assert sp["ewma_3"] == pytest.approx(np.mean(e), abs=1e-6)


def test_hann_and_spectrum_against_direct_formulas():
    from lodestar.operators.spectral import hann_smooth_of, spectrum_of
    x = np.array(GOLDEN, dtype=float)
    assert np.allclose(hann_smooth_of(x, 4), [2, 1, 2.5, 3.5, 1.5, 3, -3, 1.5, 8.5, 3])
    d = np.diff(x, prepend=x[0])
    n = len(d)
    direct = np.array([sum(d[t] * np.exp(-2j * np.pi * k * t / n) for t in range(n)) for k in range(n)])
    var, skew, kurt, mag = spectrum_of(x)
    assert var == pytest.approx(np.var(direct.real, ddof=1))
    assert mag == pytest.approx(np.mean(np.abs(direct)))


def test_feature_cache_reuses_and_separates(spark, sf01, tmp_path):
    base = str(tmp_path / "cache")
    a, built_a = sig.cached_segment_table(spark, sf01, size=SIZE, cache_dir=base)
    b, built_b = sig.cached_segment_table(spark, sf01, size=SIZE, cache_dir=base)
    c, built_c = sig.cached_segment_table(spark, sf01, size=2 * SIZE, cache_dir=base)
    assert built_a and not built_b and built_c
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() != c.count()


def test_rolling_values_are_not_shuffled(spark, sf01):
    plan = sig.segment_rolling_summary(spark, sf01, size=SIZE)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan  # several rolling values for each sample would be rows of their own
