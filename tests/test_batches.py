"""Batches, images and foreign scores of segments against direct formulas."""

from __future__ import annotations

import json

import numpy as np
import pytest

from frames import assert_frames_match, duck
from lodestar.plans import batches

SAMPLES = "seg_id string, pos int, acoustic_data short, landed_at timestamp_ntz"


def test_formula_scores_match_sql(spark, sf01, tmp_path):
    for size in (1, 100):
        out = f"{tmp_path}/{size}"
        assert_frames_match(batches.batch_score_segments(spark, sf01, batch_size=size, out_path=out), batches.BATCH_SCORE_SQL,
                            sf01, ["seg_id"], min_rows=5)
        assert all(next(open(f)).strip() == "seg_id,time_to_failure" for f in map(str, (tmp_path / str(size)).glob("*.csv")))


def test_any_model_and_short_segments(spark, tmp_path):
    rows = [("b", 1, 7, None), ("b", 0, 5, None), ("b", 0, 5, None), ("a", 3, 600, None), ("c", 0, 1, None)]
    spark.createDataFrame(rows, SAMPLES).write.parquet(f"{tmp_path}/segment_samples.parquet")
    (tmp_path / "model.json").write_text(json.dumps({"times": 10}))

    def load(content: bytes):
        times = json.loads(content)["times"]
        return lambda segments: [float(times * x[0] + len(x)) for x in segments]

    got = batches.batch_score_segments(spark, str(tmp_path), f"{tmp_path}/model.json", load, batch_size=2)
    assert dict(map(tuple, got.collect())) == {"a": 6001.0, "b": 52.0, "c": 11.0}
    assert {r["time_to_failure"] for r in batches.batch_score_segments(spark, str(tmp_path)).where("seg_id != 'b'").collect()} == {None}


@pytest.mark.parametrize(("chunk", "batch_size"), [(28, 128), (1000, 3)])
def test_swapping_back_restores_segments(spark, sf01, chunk, batch_size):
    want: dict[str, list[float]] = {}
    for seg_id, x in duck(sf01).execute("SELECT seg_id, acoustic_data FROM (SELECT DISTINCT seg_id, pos, acoustic_data FROM segment_samples) "
                                        "ORDER BY seg_id, pos").fetchall():
        want.setdefault(seg_id, []).append(float(x))
    steps = -(-max(map(len, want.values())) // chunk)
    rows = batches.time_major_batches(spark, sf01, chunk, batch_size).collect()
    assert len(rows) == steps * -(-len(want) // batch_size)
    got: dict[str, list[float]] = {}
    names = sorted(want)
    for r in sorted(rows, key=lambda r: (r["batch"], r["step"])):
        assert r["seg_ids"] == names[r["batch"] * batch_size:(r["batch"] + 1) * batch_size]
        for seg_id, part in zip(r["seg_ids"], r["samples"]):
            assert len(part) == chunk
            got.setdefault(seg_id, []).extend(part)
    assert got == {s: x + [0.0] * (steps * chunk - len(x)) for s, x in want.items()}


def test_images_by_direct_interpolation(spark, sf01):
    size, height, width, side = 1500, 40, 37, 50
    rows = batches.segment_image_set(spark, sf01, size, height, width, side).collect()
    signal: dict[int, list] = {}
    for run, x, ttf in duck(sf01).execute("SELECT run_id, acoustic_data, time_to_failure FROM (SELECT DISTINCT * FROM lab_signal) "
                                          "ORDER BY run_id, pos").fetchall():
        signal.setdefault(run, []).append((x or 0, ttf))
    segments = {(run, k): s[len(s) % size:][k * size:(k + 1) * size] for run, s in signal.items() for k in range(len(s) // size)}
    assert {(r["run_id"], r["segment"]) for r in rows} == set(segments)
    used = np.array([[x for x, _ in s[:height * width]] for s in segments.values()])
    for r in rows[:10]:
        rows_of = segments[r["run_id"], r["segment"]]
        matrix = (np.array([x for x, _ in rows_of[:height * width]]).reshape(height, width) - used.min()) / (used.max() - used.min())
        for i, j in ((0, 0), (49, 49), (17, 31), (3, 48)):
            y, x = (min(max((a + 0.5) * n / side - 0.5, 0), n - 1) for a, n in ((i, height), (j, width)))
            top, left = int(min(y, height - 2)), int(min(x, width - 2))
            want = sum(matrix[top + a, left + b] * (a * (y - top) + (1 - a) * (1 - y + top)) * (b * (x - left) + (1 - b) * (1 - x + left))
                       for a in (0, 1) for b in (0, 1))
            np.testing.assert_allclose(r["pixels"][i * side + j], want, rtol=1e-9, atol=1e-12)
        known = [t for _, t in rows_of if t is not None]
        np.testing.assert_allclose(r["label"], np.mean(known), rtol=1e-6) if known else None


def test_drift_matches_sql(spark, sf01, tmp_path):
    assert_frames_match(batches.segment_drift_report(spark, sf01), batches.SEGMENT_DRIFT_SQL, sf01, ["seg_id"], min_rows=5)
    # Made-up samples: one segment like the recording, one partly and one wholly beyond it.
    signal = [(1, k, x, None) for k, x in enumerate([0, 1, 2, 3, None])]
    samples = [("same", k, k, None) for k in range(4)] + [("half", 0, 1, None), ("half", 1, 9, None), ("far", 0, -7, None)]
    spark.createDataFrame(signal, "run_id long, pos long, acoustic_data short, time_to_failure float").write.parquet(f"{tmp_path}/lab_signal.parquet")
    spark.createDataFrame(samples, SAMPLES).write.parquet(f"{tmp_path}/segment_samples.parquet")
    got = {r["seg_id"]: tuple(r)[1:] for r in batches.segment_drift_report(spark, str(tmp_path)).collect()}
    assert got == {"same": (4, 0.0, 0), "half": (2, 0.5, 1), "far": (1, 1.0, 1)}
