"""Resumable scoring streams.

Both jobs read their input with Structured Streaming's file source, keep their
progress (which files were consumed) in a checkpoint folder and write every
micro-batch idempotently, so a stopped job restarted on the same checkpoint
neither loses nor repeats output.

* ``error_report_stream`` scores raw recordings against the per-value target
  lookup (a stream-static join with a table of at most 65,536 rows) and appends
  one row per sample to a Parquet sink, whose commit log makes the output
  exactly-once. Exact copies of a sample landing more than once are collapsed
  when the report is read, in one distributed pass, instead of holding every
  key seen in streaming state.
* ``score_segments_stream`` featurises each landed test segment with the same
  definition as training and scores it with a fitted model. Each batch is
  written to its own ``batch=<id>`` folder (a replayed batch overwrites its
  folder), and a segment already scored by an earlier batch is skipped, so a
  segment that lands again adds no row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.ordering import distinct_by_key
from lodestar.session import path_exists
from lodestar.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of one input table with its fixed schema.

    A table stored as a folder of Parquet files is streamed file by file; a
    table stored as a single file is streamed from its folder, filtered to that
    file's name. ``files_per_batch`` bounds the files taken per micro-batch.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def landing_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


# ---------------------------------------------------------------- per-sample error report

def score_against_lookup(samples: DataFrame, lookup: DataFrame) -> DataFrame:
    """Prediction and relative error of each sample with a known value and countdown.

    ``lookup`` (v, m) has one row per 16-bit sample value, a proven bound, so it
    is broadcast; the join needs no shuffle of the samples.
    """
    ttf = F.col("time_to_failure").cast("double")
    rows = samples.filter(F.col("acoustic_data").isNotNull() & F.col("time_to_failure").isNotNull())
    joined = rows.join(F.broadcast(lookup), F.col("acoustic_data").cast("int") == F.col("v"), "left")
    return joined.select(
        "run_id", "pos", ttf.alias("time_to_failure"), F.col("m").alias("prediction"),
        F.when(ttf != 0, F.abs(F.col("m") - ttf) / ttf).alias("rel_error"))


def error_report_stream(spark: SparkSession, samples: DataFrame, lookup: DataFrame, out_dir: str,
                        checkpoint_dir: str, once: bool = True):
    """Start the stream that appends scored samples to ``out_dir``.

    With ``once`` the stream drains what has landed (``availableNow``) and stops;
    otherwise it keeps running. Returns the started query.
    """
    writer = (score_against_lookup(samples, lookup).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start(out_dir)


def read_error_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as written so far: one row per distinct (run_id, pos)."""
    schema = "run_id bigint, pos bigint, time_to_failure double, prediction double, rel_error double"
    if not path_exists(spark, f"{out_dir}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return distinct_by_key(spark.read.schema(schema).parquet(out_dir), ["run_id", "pos"])


# ---------------------------------------------------------------- landed segment scoring

SCORES_SCHEMA = "seg_id string, time_to_failure double"


def read_segment_scores(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """Scores written so far (optionally only by batches before ``before_batch``)."""
    schema = SCORES_SCHEMA + ", batch bigint"
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    done = spark.read.schema(schema).option("basePath", out_dir).parquet(f"{out_dir}/batch=*")
    if before_batch is not None:
        done = done.filter(F.col("batch") < before_batch)
    return done


def score_segments_stream(spark: SparkSession, landed: DataFrame, model: PipelineModel, featurise, out_dir: str,
                          checkpoint_dir: str, once: bool = True):
    """Start the stream that scores each landed segment once.

    ``featurise(rows, key)`` turns the distinct (seg_id, pos) rows of a batch
    into one feature row per segment; ``model`` maps features to a prediction.
    Every batch overwrites its own ``batch=<id>`` folder and skips segments that
    an earlier batch scored, so replays after a failure and repeated landings
    leave exactly one row per segment.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seg_id", "pos"]).select("seg_id", "pos", F.col("acoustic_data").alias("x"))
        feats = featurise(rows, ["seg_id"])
        done = read_segment_scores(spark, out_dir, before_batch=batch_id).select("seg_id")
        fresh = feats.join(done, "seg_id", "left_anti")
        scored = model.transform(fresh).select(
            "seg_id", F.greatest(F.coalesce(F.col("prediction"), F.lit(0.0)), F.lit(0.0)).alias("time_to_failure"))
        scored.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()
