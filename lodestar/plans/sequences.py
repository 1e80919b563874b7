"""Training windows for sequence models, and randomly spaced segments.

* ``sample_windows``: seeded random end positions in each run, each with the
  ``size`` samples ending there and the countdown at its last sample.
* ``sequence_features``: the same windows cut into ``steps`` steps of
  ``length`` samples; each step, its last tenth and its last hundredth are
  summarised by moments, quantiles and extremes of the scaled signal
  (x - 5) / 3, giving one feature row per (window, step).
* ``segment_jittered``: disjoint segments inside each episode whose starts are
  pushed apart by random gaps, each gap at most a tenth of the slack still
  unused, so segments never cross a failure and the whole episode is covered
  evenly.

Windows and their steps are cut from arrays of packed samples, jittered segments
are attached to samples with a bucketed range join (``operators.ranges``); random choices are seeded hashes of the keys, so
results do not depend on partitioning or on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import segments as sg
from lodestar.operators.ordering import DEFAULT_BLOCK
from lodestar.operators.ranges import attach_to_ranges
from lodestar.plans.signal import SIZE, load_signal

STEPS = 150
STEP_LENGTH = 1000


def _unit(seed, *parts) -> F.Column:
    """A seeded pseudo-random number in [0, 1) from a hash of the key parts."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def window_ends(clean: DataFrame, size: int, per_run: int, seed: int) -> DataFrame:
    """``per_run`` seeded end offsets in each run long enough for a window.

    One small row per run is aggregated first (a partial aggregate, so a hot
    run costs one row per partition before the shuffle), then expanded.
    """
    runs = clean.groupBy("run_id").agg(F.max("run_rows").alias("run_rows")).filter(F.col("run_rows") >= size)
    ends = runs.withColumn("window", F.explode(F.sequence(F.lit(0), F.lit(per_run - 1))))
    choices = F.col("run_rows") - size + 1
    ends = ends.withColumn("end_offset", (F.lit(size - 1) + F.floor(_unit(seed, "run_id", "window") * choices))
                           .cast("bigint"))
    return ends.select("run_id", F.col("window").cast("int"), "end_offset",
                       (F.col("end_offset") - (size - 1)).alias("start_offset"))


def range_arrays(clean: DataFrame, ranges: DataFrame, by: list[str], length: int, chunk: int = STEP_LENGTH) -> DataFrame:
    """``samples`` of each range of ``length`` offsets from ``start_offset``, in order, and the countdown at its end.

    The signal is packed into arrays of ``chunk`` samples first, so that a sample
    in many ranges travels as part of an array and not as a row for each of them.
    ``by`` names the columns of ``ranges``, with ``run_id``, that tell ranges apart.
    """
    packed = clean.groupBy("run_id", F.floor(F.col("offset") / chunk).cast("bigint").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("offset", "acoustic_data", "time_to_failure"))).alias("rows")).select(
        "run_id", "chunk", F.transform("rows", lambda r: r["acoustic_data"]).alias("samples"),
        F.transform("rows", lambda r: r["time_to_failure"]).alias("countdown"))
    end = F.col("start_offset") + (length - 1)
    covered = F.sequence(F.floor(F.col("start_offset") / chunk).cast("bigint"), F.floor(end / chunk).cast("bigint"))
    head = F.col("chunk") * chunk
    first, last = F.greatest("start_offset", head), F.least(end, head + (chunk - 1))
    parts = ranges.withColumn("chunk", F.explode(covered)).join(packed, ["run_id", "chunk"]).select(
        *by, "chunk", F.slice("samples", (first - head + 1).cast("int"), (last - first + 1).cast("int")).alias("samples"),
        F.when(last == end, F.get("countdown", (end - head).cast("int"))).alias("target"))
    return parts.groupBy(*by).agg(
        F.max("target").alias("target"), F.array_sort(F.collect_list(F.struct("chunk", "samples"))).alias("parts")).select(
        *by, "target", F.flatten(F.transform("parts", lambda p: p["samples"])).alias("samples"))


def sample_windows(spark: SparkSession, data_dir: str, size: int = SIZE, per_run: int = 32,
                   seed: int = 42) -> DataFrame:
    """One row per window: its run, number, end offset, the countdown at its last
    sample and the ``size`` samples in order (NULL for dropouts)."""
    clean = load_signal(spark, data_dir)
    return range_arrays(clean, window_ends(clean, size, per_run, seed), ["run_id", "window", "end_offset"], size)


def _part_stats(z: F.Column, keep: F.Column, prefix: str) -> list[F.Column]:
    v = F.when(keep, z)
    qs = F.percentile(v, [0.25, 0.75])
    aq = F.percentile(F.abs(v), [0.05, 0.5, 0.95])
    return [F.avg(v).alias(f"{prefix}_mean"), F.stddev_pop(v).alias(f"{prefix}_std"),
            F.skewness(v).alias(f"{prefix}_skew"), F.kurtosis(v).alias(f"{prefix}_kurt"),
            F.min(v).alias(f"{prefix}_min"), F.max(v).alias(f"{prefix}_max"),
            (qs[1] - qs[0]).alias(f"{prefix}_iqr"),
            aq[0].alias(f"{prefix}_abs_q05"), aq[1].alias(f"{prefix}_abs_q50"), aq[2].alias(f"{prefix}_abs_q95")]


def sequence_features(spark: SparkSession, data_dir: str, steps: int = STEPS, length: int = STEP_LENGTH,
                      per_run: int = 32, seed: int = 42) -> DataFrame:
    """Per (window, step): statistics of the scaled signal over the whole step,
    its last tenth and its last hundredth, plus the window's target.

    Population std; skewness and kurtosis are the biased (moment) estimates,
    kurtosis in excess of 3; quantiles are interpolated.
    """
    size = steps * length
    clean = load_signal(spark, data_dir)
    ranges = window_ends(clean, size, per_run, seed).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    ranges = ranges.withColumn("start_offset", F.col("start_offset") + F.col("step") * length)
    key = ["run_id", "window", "end_offset", "step"]
    rows = range_arrays(clean, ranges, key, length).select(*key, "target", F.posexplode("samples").alias("__w", "acoustic_data"))
    z = (F.col("acoustic_data").cast("double") - 5.0) / 3.0
    tenth, hundredth = length - length // 10, length - length // 100
    aggs = (_part_stats(z, F.lit(True), "step") + _part_stats(z, F.col("__w") >= tenth, "tenth")
            + _part_stats(z, F.col("__w") >= hundredth, "hundredth")
            + [F.max(F.when(F.col("step") == steps - 1, F.col("target"))).alias("__target")])
    per_step = rows.groupBy(*key).agg(*aggs)
    # the target sits in the last step only; carry it to every step of the window
    target = per_step.groupBy("run_id", "window").agg(F.max("__target").alias("target"))
    return per_step.drop("__target").join(target, ["run_id", "window"])


# ---------------------------------------------------------------- jittered segments

def jittered_starts(episodes: DataFrame, size: int, seed: int) -> DataFrame:
    """Start offsets (within the episode) of its disjoint jittered segments.

    With m = rows div size segments and slack = rows - m * size, segment i
    starts after the previous one's end plus a gap of floor(u_i * s_i / 10),
    where s_i is the slack not yet used and u_i a seeded number in [0, 1).
    """
    m = (F.col("rows") / size).cast("int")
    idx = F.sequence(F.lit(0), m - 1)
    us = F.transform(idx, lambda i: _unit(seed, "run_id", "episode", i))
    init = F.struct(F.lit(0).cast("bigint").alias("next"), (F.col("rows") - m * size).cast("bigint").alias("slack"),
                    F.array().cast("array<bigint>").alias("starts"))

    def step(acc, u):
        gap = F.floor(u * acc["slack"] / 10).cast("bigint")
        start = acc["next"] + gap
        return F.struct((start + size).alias("next"), (acc["slack"] - gap).alias("slack"),
                        F.concat(acc["starts"], F.array(start)).alias("starts"))

    with_starts = episodes.filter(m > 0).withColumn("__s", F.aggregate(us, init, step)["starts"])
    return with_starts.select("run_id", "episode", "first_offset", "rows",
                              F.posexplode("__s").alias("segment", "episode_start"))


def segment_jittered(spark: SparkSession, data_dir: str, size: int = SIZE, seed: int = 42) -> DataFrame:
    """Statistics and label of each jittered segment: run, episode, segment
    number within the episode, its first offset in the run, count, mean, sample
    std, min, max of the non-NULL samples and the countdown at its last row."""
    clean = sg.add_episodes(load_signal(spark, data_dir), block=DEFAULT_BLOCK)
    episodes = clean.groupBy("run_id", "episode").agg(F.min("offset").alias("first_offset"),
                                                      F.count(F.lit(1)).alias("rows"))
    starts = jittered_starts(episodes, size, seed).withColumn(
        "start_offset", F.col("first_offset") + F.col("episode_start"))
    rows = attach_to_ranges(clean.select("run_id", "offset", "acoustic_data", "time_to_failure"),
                            starts.select("run_id", "episode", "segment", "start_offset"),
                            ["run_id"], "offset", "start_offset", size)
    x = F.col("acoustic_data")
    return rows.groupBy("run_id", "episode", "segment", "start_offset").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        F.max_by(F.col("time_to_failure"), F.col("offset")).alias("label"))
