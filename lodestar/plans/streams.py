"""Streaming jobs: a resumable per-sample error report and scoring of landed test segments.

Each job runs its stream until everything that has landed is processed
(``availableNow``) and returns the result table as written so far. Calling a
job again with the same ``out_dir`` and ``checkpoint_dir`` resumes where the
previous run stopped: files already consumed are not read again and nothing
already written is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans.failure import score_model, segment_features
from lodestar.plans.signal import SIZE, value_lookup
from lodestar.session import run_dir
from lodestar.sources.tables import SCHEMAS
from lodestar.streaming.scoring import (error_report_stream, landing_stream, read_error_report,
                                        read_segment_scores, score_segments_stream, table_stream)


def stream_error_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Score every recorded sample against the per-value countdown lookup as a
    stream: prediction is the lookup value of the sample, rel_error its absolute
    error relative to the countdown (NULL where the countdown is 0)."""
    base = run_dir(spark, "stream_error_report") if out_dir is None or checkpoint_dir is None else None
    out_dir = out_dir or f"{base}/report"
    checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    lookup = value_lookup(spark, data_dir).checkpoint()
    samples = table_stream(spark, data_dir, "lab_signal", files_per_batch)
    error_report_stream(spark, samples, lookup, out_dir, checkpoint_dir).awaitTermination()
    return read_error_report(spark, out_dir)


def stream_score_segments(spark: SparkSession, landing_dir: str, data_dir: str, out_dir: str,
                          checkpoint_dir: str, size: int = SIZE, model_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Score the test segments landed in ``landing_dir`` (Parquet files with the
    ``segment_samples`` schema, each holding whole segments) with the model
    trained on ``data_dir``'s recordings at segment length ``size``; the same
    model and features as ``score_test_segments``. Returns one row per segment
    scored so far."""
    model = score_model(spark, data_dir, size, model_dir)
    landed = landing_stream(spark, landing_dir, SCHEMAS["segment_samples"], files_per_batch)
    score_segments_stream(spark, landed, model, segment_features, out_dir, checkpoint_dir).awaitTermination()
    return read_segment_scores(spark, out_dir).select("seg_id", "time_to_failure")

