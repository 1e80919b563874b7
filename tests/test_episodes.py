"""Episode and index-series jobs against DuckDB statements of the same results."""

from __future__ import annotations

from collections import Counter

import pytest

from frames import assert_frames_match
from lodestar.plans import episodes as ep


@pytest.mark.parametrize("job,sql,key", [
    (ep.episode_training_set, ep.EPISODE_TRAINING_SET_SQL, ["episode_id", "step"]),
    (ep.episode_score_histogram, ep.EPISODE_SCORE_HISTOGRAM_SQL, ["bin"]),
    (ep.split_by_group, ep.SPLIT_BY_GROUP_SQL, ["episode_id", "step"]),
    (ep.index_series_ingest, ep.INDEX_SERIES_INGEST_SQL, ["series_id", "year", "month"]),
    (ep.index_inflation_report, ep.INDEX_INFLATION_SQL, ["series_id", "year", "month"]),
])
def test_jobs_match_sql(spark, odd, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key, min_rows=1)


def test_index_upsert_is_idempotent(spark, odd, tmp_path):
    a = ep.index_series_ingest(spark, odd, table_dir=str(tmp_path / "t"), text_dir=str(tmp_path / "x1"))
    b = ep.index_series_ingest(spark, odd, table_dir=str(tmp_path / "t"), text_dir=str(tmp_path / "x2"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_each_series_has_one_text_file(spark, odd, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        merged = ep.index_series_ingest(spark, odd, table_dir=str(tmp_path / "t"), text_dir=str(tmp_path / "x"))
    finally:
        spark.conf.set(setting, before)
    assert len(merged.inputFiles()) > 1
    files = Counter(f.parent.name.removeprefix("series_id=") for f in (tmp_path / "x").glob("*/*.csv"))
    assert files == {r["series_id"]: 1 for r in merged.select("series_id").distinct().collect()}
    written = spark.read.option("header", True).csv(str(tmp_path / "x"))
    assert written.count() == merged.count()
