"""Row numbers over many partitions, and smaller operators at their edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lodestar.functions.nested import parse_list
from lodestar.operators import ordering
from lodestar.operators.ordering import global_position
from lodestar.operators.spectral import hann_smooth_of, hann_window
from lodestar.plans.signal import value_lookup
from lodestar.sources.tables import SCHEMAS


def test_positions_are_whole_on_a_wide_table(spark):
    rows = spark.range(3_000_000).select("id", F.xxhash64("id").alias("h"), F.repeat(F.md5(
        F.col("id").cast("string").cast("binary")), 3).alias("wide"))
    found = global_position(rows, ["h", "id"]).agg(
        F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(found) == (3_000_000, 3_000_000, 0, 2_999_999)


def test_positions_follow_the_order(spark):
    rows = global_position(spark.createDataFrame([(v,) for v in (5, 3, 9, 1)], "v int"), ["v"]).collect()
    assert {r["v"]: r["pos"] for r in rows} == {1: 0, 3: 1, 5: 2, 9: 3}


def test_smoothing_keeps_the_length_of_short_segments():
    x = np.full(100, 5.0)
    full = np.convolve(x, hann_window(150))
    assert len(hann_smooth_of(x, 150)) == 100
    assert np.allclose(hann_smooth_of(x, 150), full[74:174])


def test_list_text_keeps_names_and_escapes(spark):
    text = r"""[{'id': 1, 'name': 'A: None, B'}, {'id': None, 'name': 'caf\xe9'}]"""
    rows = spark.createDataFrame([(text,)], "t string").select(parse_list(F.col("t"), "genres").alias("g")).first()["g"]
    assert [(r["id"], r["name"]) for r in rows] == [(1, "A: None, B"), (None, "café")]


def test_copies_are_sought_after_rows_are_dealt_out(spark, monkeypatch, tmp_path):
    rows = [(r, p, p % 7, float(p)) for r in (1, 2) for p in range(20)]
    spark.createDataFrame(rows + rows[::3], SCHEMAS["lab_signal"]).write.parquet(f"{tmp_path}/lab_signal.parquet")
    monkeypatch.setattr(ordering, "DISTINCT_ROWS", 10)
    lookup = value_lookup(spark, str(tmp_path))
    assert {r["v"]: r["m"] for r in lookup.collect()} == {v: np.mean(range(v, 20, 7)) for v in range(7)}
    below = lookup._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in below
