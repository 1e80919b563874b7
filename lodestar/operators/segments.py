"""Signal cleaning, segmentation and per-segment features.

The raw signal is a long table ``(run_id, pos, acoustic_data, time_to_failure)``
in no particular stored order. ``clean_signal`` removes copies and numbers each
run's samples (``offset``) without one window per run; ``cut_segments`` slices
runs into whole fixed-size segments. Every feature below then runs per
``(run_id, segment)``: a bounded group of ``size`` rows, so the work spreads
over as many tasks as there are segments whatever the length of a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import corrected_kurt, corrected_skew, interpolated_percentiles
from lodestar.operators.ordering import DEFAULT_BLOCK, number_distinct_in_order
from lodestar.operators.sliding import sliding_moments

SEG = ["run_id", "segment"]

# Default segment length in samples, and the window pairs of the short-term /
# long-term energy ratio, as the standard feature set defines them.
DEFAULT_SEGMENT_SIZE = 150_000
STA_LTA_PAIRS = [(500, 10000), (5000, 100000), (3333, 6666), (10000, 25000),
                 (50, 1000), (100, 5000), (333, 666), (4000, 10000)]
QUANTILE_PROBS = [0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]
EDGE_WIDTHS = [10_000, 50_000]
THRESHOLDS = [-50, -10, 10, 50]
ROLLING_WIDTHS = [10, 100, 1000]
ROLLING_SUMMARY = ["mean", "std", "min", "max", "q01", "q05", "q95", "q99", "mean_change", "max_abs", "band_upper", "band_lower"]
EWMA_SPANS = [300, 3000, 6000]


def clean_signal(lab: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct (run_id, pos) samples with ``offset`` from 0 per run in pos order,
    ``acoustic_data`` widened to int, ``time_to_failure`` to double, and
    ``run_rows`` (the run's distinct sample count)."""
    typed = lab.select(
        "run_id", "pos",
        F.col("acoustic_data").cast("int").alias("acoustic_data"),
        F.col("time_to_failure").cast("double").alias("time_to_failure"))
    return number_distinct_in_order(typed, ["run_id"], "pos", block=block,
                                    offset_col="offset", count_col="run_rows")


def add_episodes(clean: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Number episodes within each run: a new episode starts wherever the countdown
    rises from one non-NULL value to the next. NULL values neither start nor
    break an episode. Runs of any length: block-local windows plus small
    per-block tables carry the previous value and the episode count."""
    from lodestar.operators.ordering import blocked_running_sum, carry_last_non_null
    with_prev = carry_last_non_null(clean, ["run_id"], "offset", "time_to_failure", "__prev_ttf", block=block)
    rises = with_prev.withColumn(
        "__rise", F.when(F.col("time_to_failure").isNotNull() & F.col("__prev_ttf").isNotNull()
                         & (F.col("time_to_failure") > F.col("__prev_ttf")), 1).otherwise(0).cast("bigint"))
    out = blocked_running_sum(rises, ["run_id"], "offset", "__rise", "episode", block=block)
    return out.drop("__prev_ttf", "__rise")


def cut_segments(clean: DataFrame, size: int = DEFAULT_SEGMENT_SIZE) -> DataFrame:
    """Whole segments only: ``segment = offset div size``; a run's incomplete tail is dropped.

    Adds ``seg_offset`` (0..size-1) and ``x`` (the sample, NULL kept). Whether
    a segment is whole follows from the run's row count, so no extra
    aggregation is needed.
    """
    seg = F.floor(F.col("offset") / F.lit(size)).cast("bigint")
    return (clean
            .withColumn("segment", seg)
            .filter((F.col("segment") + 1) * F.lit(size) <= F.col("run_rows"))
            .withColumn("seg_offset", F.col("offset") - F.col("segment") * F.lit(size))
            .withColumn("x", F.col("acoustic_data")))


def basic_stats(segs: DataFrame) -> DataFrame:
    """n, mean, sample std, min, max, sum of non-NULL samples and the label
    (countdown at the segment's last row) per segment."""
    return segs.groupBy(*SEG).agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.sum(F.col("x").cast("bigint")).alias("sum"),
        F.max_by(F.struct("time_to_failure"), "pos").getField("time_to_failure").alias("label"))


def amplitude(segs: DataFrame, big: int = 500) -> DataFrame:
    """Statistics of |x|, asymmetry of the extremes and count of |x| > big."""
    ax = F.abs(F.col("x"))
    return segs.groupBy(*SEG).agg(
        F.min(ax).cast("double").alias("abs_min"),
        F.max(ax).cast("double").alias("abs_max"),
        F.avg(ax).alias("abs_mean"),
        F.stddev_samp(ax).alias("abs_std"),
        F.try_divide(F.max("x").cast("double"), F.abs(F.min("x"))).alias("max_to_min"),
        (F.max("x") - F.abs(F.min("x"))).cast("double").alias("max_minus_min"),
        F.count_if(ax > big).cast("bigint").alias("count_big"))


def quantiles(segs: DataFrame, probs=QUANTILE_PROBS) -> DataFrame:
    """Exact interpolated quantiles of x and |x|, one row per probability, with the IQR."""
    agg = segs.groupBy(*SEG).agg(
        interpolated_percentiles("x", probs).alias("qs"),
        interpolated_percentiles(F.abs(F.col("x")), probs).alias("aqs"),
        interpolated_percentiles("x", [0.25, 0.75]).alias("quart"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (agg
            .select(*SEG, F.col("quart"), F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("q"),
                                                                 F.col("aqs").alias("abs_q"))).alias("z"))
            .select(*SEG, F.col("z.p").alias("p"), F.col("z.q").alias("q"), F.col("z.abs_q").alias("abs_q"),
                    (F.col("quart")[1] - F.col("quart")[0]).alias("iqr")))


def value_histogram(segs: DataFrame) -> DataFrame:
    """Counts of each distinct non-NULL sample value per segment: a small table
    (distinct values per segment) from which order statistics are exact."""
    return segs.filter(F.col("x").isNotNull()).groupBy(*SEG, "x").agg(F.count(F.lit(1)).alias("c"))


def shape(segs: DataFrame, trim: float = 0.1) -> DataFrame:
    """Corrected skewness and kurtosis, central moments 2..7, mean absolute
    deviation about the mean, and the mean trimmed by floor(trim n) at each end.

    Everything comes from the per-segment value histogram: central moments are
    sums over distinct values weighted by their counts, which is exact for the
    integer samples and far smaller than the raw rows.
    """
    hist = value_histogram(segs)
    wseg = Window.partitionBy(*SEG)
    h = (hist
         .withColumn("n", F.sum("c").over(wseg))
         .withColumn("m", F.sum(F.col("x") * F.col("c")).over(wseg) / F.col("n")))
    worder = Window.partitionBy(*SEG).orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    h = h.withColumn("before", F.coalesce(F.sum("c").over(worder), F.lit(0)))
    k = F.floor(F.col("n") * F.lit(trim))
    kept = F.greatest(F.lit(0), F.least(F.col("before") + F.col("c"), F.col("n") - k) - F.greatest(F.col("before"), k))
    d = F.col("x") - F.col("m")
    moments = [(F.sum(F.pow(d, p) * F.col("c")) / F.first("n")).alias(f"moment{p}") for p in range(2, 8)]
    out = h.groupBy(*SEG).agg(
        F.first("n").alias("n"),
        *moments,
        (F.sum(F.abs(d) * F.col("c")) / F.first("n")).alias("mad"),
        F.try_divide(F.sum(F.col("x") * kept), F.first("n") - 2 * F.first(k)).alias("trimmed"))
    n = F.col("n").cast("double")
    return out.select(
        *SEG,
        corrected_skew(F.col("moment2"), F.col("moment3"), n).alias("skew"),
        corrected_kurt(F.col("moment2"), F.col("moment4"), n).alias("kurt"),
        *[F.col(f"moment{p}") for p in range(2, 8)], "mad", "trimmed")


def change_trend(segs: DataFrame) -> DataFrame:
    """Mean signed change and mean finite relative change over consecutive
    non-NULL rows, and least-squares slopes of x and |x| on the offset."""
    w = Window.partitionBy(*SEG).orderBy("seg_offset")
    prev = F.lag("x").over(w)
    d = segs.withColumn("prev", prev)
    diff = F.col("x") - F.col("prev")
    return d.groupBy(*SEG).agg(
        F.avg(diff).alias("mean_change"),
        F.avg(F.when(F.col("prev") != 0, F.try_divide(diff, F.col("prev")))).alias("change_rate"),
        F.regr_slope(F.col("x").cast("double"), F.col("seg_offset").cast("double")).alias("slope"),
        F.regr_slope(F.abs(F.col("x")).cast("double"), F.col("seg_offset").cast("double")).alias("abs_slope"))


def edges(segs: DataFrame, size: int, widths=EDGE_WIDTHS) -> DataFrame:
    """Mean, sample std, min, max and change rate of the first and last n rows."""
    w = Window.partitionBy(*SEG).orderBy("seg_offset")
    d = segs.withColumn("prev", F.lag("x").over(w))
    rate = F.when(F.col("prev") != 0, F.try_divide(F.col("x") - F.col("prev"), F.col("prev")))
    aggs = []
    for width in widths:
        for edge in ("first", "last"):
            inside = (F.col("seg_offset") < width) if edge == "first" else (F.col("seg_offset") >= size - width)
            first_row = F.lit(0) if edge == "first" else F.lit(size - width)
            xv = F.when(inside, F.col("x"))
            rv = F.when(inside & (F.col("seg_offset") != first_row), rate)
            tag = f"{edge}_{width}"
            aggs += [F.avg(xv).alias(f"mean_{tag}"), F.stddev_samp(xv).alias(f"std_{tag}"),
                     F.min(xv).alias(f"min_{tag}"), F.max(xv).alias(f"max_{tag}"),
                     F.avg(rv).alias(f"rate_{tag}")]
    wide = d.groupBy(*SEG).agg(*aggs)
    rows = [F.struct(F.lit(edge).alias("edge"), F.lit(width).alias("width"),
                     F.col(f"mean_{edge}_{width}").alias("mean"), F.col(f"std_{edge}_{width}").alias("std"),
                     F.col(f"min_{edge}_{width}").alias("min"), F.col(f"max_{edge}_{width}").alias("max"),
                     F.col(f"rate_{edge}_{width}").alias("change_rate"))
            for width in widths for edge in ("first", "last")]
    return wide.select(*SEG, F.explode(F.array(*rows)).alias("e")).select(*SEG, "e.*")


def sta_lta(segs: DataFrame, pairs=STA_LTA_PAIRS) -> DataFrame:
    """Mean short-term / long-term energy ratio per segment for each window pair.

    Energies are differences of one exact running sum of x^2 (a long), so each
    window costs O(1) per row whatever its width.
    """
    w = Window.partitionBy(*SEG).orderBy("seg_offset")
    x = F.coalesce(F.col("x"), F.lit(0)).cast("bigint")
    d = segs.withColumn("cs", F.sum(x * x).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ratios = []
    for s, l in pairs:
        short = (F.col("cs") - F.lag("cs", s, 0).over(w)) / F.lit(float(s))
        long = (F.col("cs") - F.lag("cs", l, 0).over(w)) / F.lit(float(l))
        ratio = F.when((F.col("seg_offset") >= l - 1) & (long != 0), F.try_divide(short, long)).otherwise(F.lit(0.0))
        ratios.append(ratio.alias(f"r_{s}_{l}"))
    wide = d.select(*SEG, *ratios).groupBy(*SEG).agg(*[F.avg(f"r_{s}_{l}").alias(f"r_{s}_{l}") for s, l in pairs])
    rows = [F.struct(F.lit(s).alias("short"), F.lit(l).alias("long"), F.col(f"r_{s}_{l}").alias("mean_ratio"))
            for s, l in pairs]
    return wide.select(*SEG, F.explode(F.array(*rows)).alias("r")).select(*SEG, "r.*")


def threshold_features(segs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Share of non-NULL samples above each threshold, and quantiles 0.1 and 0.9 of the step."""
    x = segs.filter(F.col("x").isNotNull())
    aggs = []
    for t in thresholds:
        step = F.when(F.col("x") > t, 1).otherwise(0)
        name = f"t{t}".replace("-", "m")
        aggs += [F.avg(step).alias(f"share_{name}"),
                 interpolated_percentiles(step, [0.1, 0.9]).alias(f"q_{name}")]
    wide = x.groupBy(*SEG).agg(*aggs)
    rows = []
    for t in thresholds:
        name = f"t{t}".replace("-", "m")
        rows.append(F.struct(F.lit(t).alias("threshold"), F.col(f"share_{name}").alias("share_above"),
                             F.col(f"q_{name}")[0].alias("q10"), F.col(f"q_{name}")[1].alias("q90")))
    return wide.select(*SEG, F.explode(F.array(*rows)).alias("r")).select(*SEG, "r.*")


def local_peaks(segs: DataFrame) -> DataFrame:
    """Interior rows whose non-NULL sample is at least both non-NULL neighbours:
    their count and the first one."""
    w = Window.partitionBy(*SEG).orderBy("seg_offset")
    prev, nxt = F.lag("x").over(w), F.lead("x").over(w)
    d = segs.withColumn("prev", prev).withColumn("next", nxt)
    peak = (F.col("x").isNotNull() & F.col("prev").isNotNull() & F.col("next").isNotNull()
            & (F.col("x") >= F.col("prev")) & (F.col("x") >= F.col("next")))
    d = d.withColumn("peak", peak)
    first = F.min_by(F.struct(F.col("pos"), F.col("x")), F.when(F.col("peak"), F.col("pos")))
    return d.groupBy(*SEG).agg(
        F.count_if("peak").cast("bigint").alias("peaks"),
        first.alias("f")).select(
        *SEG, "peaks", F.col("f.pos").alias("first_pos"), F.col("f.x").alias("first_value"))


def rolling_summary_of(x: np.ndarray, widths: list[int], band_width: int, k_band: float) -> pd.DataFrame:
    """One row for each kind and width of which the values ``x`` fill a frame; NaN stands for no value."""
    rolled = [(kind, width, v) for width, mean, squares in sliding_moments(x, widths)
              for kind, v in (("mean", mean), ("std", np.sqrt(squares / (width - 1)) if width > 1 else mean[:0])) if len(v)]
    middle, reach = (next((v.mean() for kind, width, v in rolled if (kind, width) == (k, band_width)), np.nan)
                     for k in ("mean", "std"))
    return pd.DataFrame(
        [(kind, width, v.mean(), v.std(), v.min(), v.max(), *np.quantile(v, [0.01, 0.05, 0.95, 0.99]),
          (v[-1] - v[0]) / (len(v) - 1) if len(v) > 1 else np.nan, np.abs(v).max(),
          middle + k_band * reach, middle - k_band * reach) for kind, width, v in rolled],
        columns=["kind", "width", *ROLLING_SUMMARY])


def rolling_summary(segs: DataFrame, widths=ROLLING_WIDTHS, band_width: int = 1000, k_band: float = 3.0) -> DataFrame:
    """Summaries of the trailing rolling means and sample stds of the non-NULL samples of each segment, with
    bands mean(rolling mean) +- k * mean(rolling std) at ``band_width``.

    Only the samples are shuffled. Their rolling values, several for each sample, exist for one segment at a time.
    """
    widths = list(widths)

    def per_segment(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = rows["x"].to_numpy(float)[np.argsort(rows["seg_offset"].to_numpy())]
        found = rolling_summary_of(x, widths, band_width, k_band)
        found.insert(0, "run_id", key[0])
        found.insert(1, "segment", key[1])
        return found

    schema = "run_id bigint, segment bigint, kind string, width int, " + ", ".join(f"{c} double" for c in ROLLING_SUMMARY)
    out = (segs.filter(F.col("x").isNotNull()).select(*SEG, F.col("seg_offset").cast("int").alias("seg_offset"), "x")
           .groupBy(*SEG).applyInPandas(per_segment, schema))
    return out.select(*SEG, "kind", "width", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ROLLING_SUMMARY])
