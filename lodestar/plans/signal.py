"""Signal jobs: from raw laboratory recordings to per-segment features.

Each job takes the folder holding the input tables and returns a DataFrame.
Segment jobs cut every run into whole segments of ``size`` samples (default
150,000, the standard length) and reduce each segment to features. The SQL
constants beside the jobs state the same results for DuckDB over the raw
tables (registered as views under their table names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import safe_div
from lodestar.operators import segments as sg
from lodestar.operators.ordering import (DEFAULT_BLOCK, blocked_running_sum, carry_last_non_null,
                                         distinct_by_key, global_position, seeded_order_key)
from lodestar.operators.spectral import spectral_features
from lodestar.session import job_dir, run_dir
from lodestar.sources.sinks import materialize, write_parquet
from lodestar.sources.tables import read_table, table_state

SEG = sg.SEG
SIZE = sg.DEFAULT_SEGMENT_SIZE


def load_signal(spark: SparkSession, data_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct, numbered samples of every run (see ``segments.clean_signal``)."""
    return sg.clean_signal(read_table(spark, data_dir, "lab_signal"), block=block)


def load_segments(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    return sg.cut_segments(load_signal(spark, data_dir), size)


# ---------------------------------------------------------------- ingest

SIGNAL_INGEST_SQL = """
WITH d AS (SELECT DISTINCT run_id, pos, CAST(acoustic_data AS INTEGER) AS acoustic_data,
                  CAST(time_to_failure AS DOUBLE) AS ttf FROM lab_signal),
p AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1 AS "offset",
             last_value(ttf IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT run_id, pos, "offset",
       sum(CASE WHEN ttf > prev THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS episode,
       acoustic_data, ttf AS time_to_failure
FROM p
"""


def ingest_signal(spark: SparkSession, data_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Clean signal with episode numbers (not written)."""
    clean = load_signal(spark, data_dir, block=block)
    return sg.add_episodes(clean, block=block).select(
        "run_id", "pos", "offset", "episode", "acoustic_data", "time_to_failure")


def signal_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load raw recordings into a clean, ordered signal table with episode numbers.

    Reads Parquet with a fixed schema, collapses repeated (run_id, pos) rows,
    numbers each run's samples, counts episodes (a rise of the countdown starts
    one) and writes the table partitioned by run. Returns the written table.
    """
    table = ingest_signal(spark, data_dir)
    path = out_path or run_dir(spark, "signal_ingest")
    return write_parquet(table, path, partition_by=["run_id"])


SPLIT_EPISODES_SQL = """
WITH e AS (""" + SIGNAL_INGEST_SQL + """)
SELECT run_id, episode, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS rows,
       arg_min(time_to_failure, pos) AS start_ttf, arg_max(time_to_failure, pos) AS end_ttf
FROM e GROUP BY run_id, episode
"""


def split_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent and countdown range of each episode (rows between failures) of each run."""
    ep = ingest_signal(spark, data_dir)
    known = F.when(F.col("time_to_failure").isNotNull(), F.col("pos"))
    return ep.groupBy("run_id", "episode").agg(
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("time_to_failure", known).alias("start_ttf"),
        F.max_by("time_to_failure", known).alias("end_ttf"))


# ---------------------------------------------------------------- segments

SEGMENTS_CTE = """
WITH dedup AS (
  SELECT DISTINCT run_id, pos, CAST(acoustic_data AS INTEGER) AS x, CAST(time_to_failure AS DOUBLE) AS ttf
  FROM lab_signal),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1 AS off,
         count(*) OVER (PARTITION BY run_id) AS run_rows FROM dedup),
segs AS (
  SELECT run_id, pos, x, ttf, off // {size} AS segment, off % {size} AS seg_offset
  FROM numbered WHERE (off // {size} + 1) * {size} <= run_rows)
"""

SEGMENT_STATS_SQL = SEGMENTS_CTE + """
SELECT run_id, segment, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
       CAST(sum(x) AS BIGINT) AS sum, max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS label
FROM segs GROUP BY run_id, segment
"""


def segment_stats(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Whole fixed-size segments of each run with n, mean, sample std, min, max,
    sum of the non-NULL samples and the label (countdown at the last row)."""
    return sg.basic_stats(load_segments(spark, data_dir, size))


SEGMENT_AMPLITUDE_SQL = SEGMENTS_CTE + """
SELECT run_id, segment, CAST(min(abs(x)) AS DOUBLE) AS abs_min, CAST(max(abs(x)) AS DOUBLE) AS abs_max,
       avg(abs(x)) AS abs_mean, stddev_samp(abs(x)) AS abs_std,
       CASE WHEN min(x) = 0 THEN NULL ELSE CAST(max(x) AS DOUBLE) / abs(min(x)) END AS max_to_min,
       CAST(max(x) - abs(min(x)) AS DOUBLE) AS max_minus_min,
       count(*) FILTER (WHERE abs(x) > {big}) AS count_big
FROM segs GROUP BY run_id, segment
"""


def segment_amplitude(spark: SparkSession, data_dir: str, size: int = SIZE, big: int = 500) -> DataFrame:
    """Statistics of |x|, max / |min|, max - |min| and the count of |x| > big per segment."""
    return sg.amplitude(load_segments(spark, data_dir, size), big=big)


SEGMENT_QUANTILES_SQL = SEGMENTS_CTE + """
SELECT run_id, segment, unnest([0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]) AS p,
       unnest(qs) AS q, unnest(aqs) AS abs_q, iqr
FROM (SELECT run_id, segment,
             quantile_cont(x, [0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]) AS qs,
             quantile_cont(abs(x), [0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]) AS aqs,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
      FROM segs GROUP BY run_id, segment)
"""


def segment_quantiles(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Exact interpolated quantiles of x and |x| per segment, with the IQR."""
    return sg.quantiles(load_segments(spark, data_dir, size))


SEGMENT_SHAPE_SQL = SEGMENTS_CTE + """,
v AS (SELECT run_id, segment, x, avg(x) OVER (PARTITION BY run_id, segment) AS m,
             count(x) OVER (PARTITION BY run_id, segment) AS n,
             row_number() OVER (PARTITION BY run_id, segment ORDER BY x) AS rk
      FROM segs WHERE x IS NOT NULL),
mo AS (SELECT run_id, segment, any_value(n) AS n,
              avg(power(x - m, 2)) AS m2, avg(power(x - m, 3)) AS m3, avg(power(x - m, 4)) AS m4,
              avg(power(x - m, 5)) AS m5, avg(power(x - m, 6)) AS m6, avg(power(x - m, 7)) AS m7,
              avg(abs(x - m)) AS mad,
              avg(x) FILTER (WHERE rk > floor(n * 0.1) AND rk <= n - floor(n * 0.1)) AS trimmed
       FROM v GROUP BY run_id, segment)
SELECT run_id, segment,
       CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
       CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END
           AS kurt,
       m2 AS moment2, m3 AS moment3, m4 AS moment4, m5 AS moment5, m6 AS moment6, m7 AS moment7, mad, trimmed
FROM mo
"""


def segment_shape(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Corrected skewness and kurtosis, central moments 2..7, mean absolute
    deviation and 10 % trimmed mean per segment."""
    return sg.shape(load_segments(spark, data_dir, size))


SEGMENT_EDGES_SQL = SEGMENTS_CTE + """,
e AS (SELECT s.*, edge, width FROM segs s,
      (VALUES ('first', 10000), ('last', 10000), ('first', 50000), ('last', 50000)) t(edge, width)
      WHERE (edge = 'first' AND seg_offset < width) OR (edge = 'last' AND seg_offset >= {size} - width)),
l AS (SELECT *, lag(x) OVER (PARTITION BY run_id, segment, edge, width ORDER BY seg_offset) AS prev FROM e)
SELECT run_id, segment, edge, width, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
       avg(CASE WHEN prev <> 0 THEN (x - prev) / prev END) AS change_rate
FROM l GROUP BY run_id, segment, edge, width
"""


def segment_edges(spark: SparkSession, data_dir: str, size: int = SIZE, widths=tuple(sg.EDGE_WIDTHS)) -> DataFrame:
    """Mean, sample std, min, max and change rate of the first and last n rows of each segment."""
    return sg.edges(load_segments(spark, data_dir, size), size, list(widths))


SEGMENT_CHANGE_TREND_SQL = SEGMENTS_CTE + """,
l AS (SELECT *, lag(x) OVER (PARTITION BY run_id, segment ORDER BY seg_offset) AS prev FROM segs)
SELECT run_id, segment, avg(x - prev) AS mean_change,
       avg(CASE WHEN prev <> 0 THEN (x - prev) / prev END) AS change_rate,
       regr_slope(x, seg_offset) AS slope, regr_slope(abs(x), seg_offset) AS abs_slope
FROM l GROUP BY run_id, segment
"""


def segment_change_trend(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Mean change, mean finite rate of change and least-squares slopes of x and |x|."""
    return sg.change_trend(load_segments(spark, data_dir, size))


def _sta_lta_sql_pair(s: int, l: int) -> str:
    return f"""
SELECT run_id, segment, {s} AS short, {l} AS long,
       avg(CASE WHEN seg_offset >= {l} - 1 AND lt <> 0 THEN st / lt ELSE 0 END) AS mean_ratio
FROM (SELECT run_id, segment, seg_offset,
             sum(xx) OVER (PARTITION BY run_id, segment ORDER BY seg_offset
                           ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW) / {s} AS st,
             sum(xx) OVER (PARTITION BY run_id, segment ORDER BY seg_offset
                           ROWS BETWEEN {l - 1} PRECEDING AND CURRENT ROW) / {l} AS lt
      FROM (SELECT *, CAST(coalesce(x, 0) AS DOUBLE) * coalesce(x, 0) AS xx FROM segs))
GROUP BY run_id, segment"""


STA_LTA_SQL = SEGMENTS_CTE + "\nUNION ALL\n".join(_sta_lta_sql_pair(s, l) for s, l in sg.STA_LTA_PAIRS)


def sta_lta(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Mean short-term / long-term energy ratio per segment for the standard window pairs."""
    return sg.sta_lta(load_segments(spark, data_dir, size))


THRESHOLD_FEATURES_SQL = SEGMENTS_CTE + """
SELECT run_id, segment, threshold, avg(step) AS share_above,
       quantile_cont(step, 0.1) AS q10, quantile_cont(step, 0.9) AS q90
FROM (SELECT run_id, segment, threshold, CASE WHEN x > threshold THEN 1 ELSE 0 END AS step
      FROM segs, (VALUES (-50), (-10), (10), (50)) t(threshold) WHERE x IS NOT NULL)
GROUP BY run_id, segment, threshold
"""


def threshold_features(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Share of samples above each threshold and quantiles 0.1 / 0.9 of the step."""
    return sg.threshold_features(load_segments(spark, data_dir, size))


LOCAL_PEAKS_SQL = SEGMENTS_CTE + """,
l AS (SELECT *, lag(x) OVER w AS prev, lead(x) OVER w AS nxt FROM segs
      WINDOW w AS (PARTITION BY run_id, segment ORDER BY seg_offset)),
p AS (SELECT *, (x IS NOT NULL AND prev IS NOT NULL AND nxt IS NOT NULL AND x >= prev AND x >= nxt) AS peak
      FROM l)
SELECT run_id, segment, count(*) FILTER (WHERE peak) AS peaks, min(pos) FILTER (WHERE peak) AS first_pos,
       arg_min(x, pos) FILTER (WHERE peak) AS first_value
FROM p GROUP BY run_id, segment
"""


def local_peaks(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Count of interior local maxima per segment, and the first one."""
    return sg.local_peaks(load_segments(spark, data_dir, size))


def _rolling_sql(kind: str, w: int) -> str:
    agg = "avg" if kind == "mean" else "stddev_samp"
    return f"""
SELECT run_id, segment, k, '{kind}' AS kind, {w} AS width,
       CASE WHEN count(x) OVER fr = {w} THEN {agg}(x) OVER fr END AS v
FROM nn WINDOW fr AS (PARTITION BY run_id, segment ORDER BY k ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"""


SEGMENT_ROLLING_SUMMARY_SQL = SEGMENTS_CTE + """,
nn AS (SELECT run_id, segment, x, row_number() OVER (PARTITION BY run_id, segment ORDER BY seg_offset) AS k
       FROM segs WHERE x IS NOT NULL),
r AS (""" + "\nUNION ALL\n".join(_rolling_sql(k, w) for k in ("mean", "std") for w in sg.ROLLING_WIDTHS) + """),
rv AS (SELECT *, v - lag(v) OVER (PARTITION BY run_id, segment, kind, width ORDER BY k) AS dv
       FROM r WHERE v IS NOT NULL),
su AS (SELECT run_id, segment, kind, width, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max,
              quantile_cont(v, 0.01) AS q01, quantile_cont(v, 0.05) AS q05,
              quantile_cont(v, 0.95) AS q95, quantile_cont(v, 0.99) AS q99,
              avg(dv) AS mean_change, max(abs(v)) AS max_abs
       FROM rv GROUP BY run_id, segment, kind, width),
b AS (SELECT run_id, segment, max(CASE WHEN kind = 'mean' AND width = 1000 THEN mean END) AS bm,
             max(CASE WHEN kind = 'std' AND width = 1000 THEN mean END) AS bs
      FROM su GROUP BY run_id, segment)
SELECT su.*, bm + 3 * bs AS band_upper, bm - 3 * bs AS band_lower
FROM su JOIN b USING (run_id, segment)
"""


def segment_rolling_summary(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Summaries of rolling means and stds (widths 10, 100, 1000) inside each
    segment, with Bollinger-style bands at width 1000."""
    return sg.rolling_summary(load_segments(spark, data_dir, size))


def spectral(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """All per-segment transform features in one pass over the segments."""
    return spectral_features(load_segments(spark, data_dir, size))


def hilbert_envelope(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Mean magnitude of the analytic signal of each segment."""
    return spectral(spark, data_dir, size).select(*SEG, "envelope")


def hann_smooth(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Segment mean of the signal smoothed by a normalised Hann window of width 150."""
    return spectral(spark, data_dir, size).select(*SEG, "hann_mean")


def spectrum_stats(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Variance, corrected skewness and kurtosis of the real part of the DFT of
    the differenced segment, and the mean magnitude of the transform."""
    return spectral(spark, data_dir, size).select(*SEG, "fft_var", "fft_skew", "fft_kurt", "mag_mean")


def signal_ewma(spark: SparkSession, data_dir: str, size: int = SIZE, spans=tuple(sg.EWMA_SPANS)) -> DataFrame:
    """Mean per segment of the adjusted exponentially weighted mean, per span."""
    spans = list(spans)
    feats = spectral_features(load_segments(spark, data_dir, size), spans=spans)
    rows = [F.struct(F.lit(s).alias("span"), F.col(f"ewma_{s}").alias("ewma_mean")) for s in spans]
    return feats.select(*SEG, F.explode(F.array(*rows)).alias("r")).select(*SEG, "r.span", "r.ewma_mean")


SIGNAL_TO_IMAGE_SQL = SEGMENTS_CTE + """,
f AS (SELECT run_id, segment, seg_offset, coalesce(x, 0) AS x FROM segs WHERE seg_offset < {side} * {side}),
mm AS (SELECT *, min(x) OVER (PARTITION BY run_id, segment) AS mn, max(x) OVER (PARTITION BY run_id, segment) AS mx
       FROM f)
SELECT run_id, segment, {side} AS height, {side} AS width,
       list(CASE WHEN mx = mn THEN 0 ELSE CAST(round_even(CAST(x - mn AS DOUBLE) / (mx - mn) * 255, 0) AS INTEGER)
            END ORDER BY seg_offset) AS pixels
FROM mm GROUP BY run_id, segment
"""


def signal_to_image(spark: SparkSession, data_dir: str, size: int = SIZE, side: int = 387) -> DataFrame:
    """Fold the first side^2 samples of each segment row by row into a square
    matrix, scaled so min maps to 0 and max to 255 (rounded half to even)."""
    segs = load_segments(spark, data_dir, size).filter(F.col("seg_offset") < side * side)
    wseg = Window.partitionBy(*SEG)
    x = F.coalesce(F.col("x"), F.lit(0))
    d = segs.select(*SEG, "seg_offset", x.alias("x")) \
        .withColumn("mn", F.min("x").over(wseg)).withColumn("mx", F.max("x").over(wseg))
    scaled = F.when(F.col("mx") == F.col("mn"), F.lit(0)).otherwise(
        F.bround((F.col("x") - F.col("mn")).cast("double") / (F.col("mx") - F.col("mn")) * 255, 0).cast("int"))
    d = d.withColumn("px", scaled)
    return d.groupBy(*SEG).agg(
        F.lit(side).alias("height"), F.lit(side).alias("width"),
        F.transform(F.array_sort(F.collect_list(F.struct("seg_offset", "px"))), lambda s: s["px"]).alias("pixels"))


# ---------------------------------------------------------------- whole-run series

INTEGRATE_SIGNAL_SQL = """
WITH d AS (SELECT DISTINCT run_id, pos, CAST(coalesce(acoustic_data, 0) AS DOUBLE) AS a FROM lab_signal),
v AS (SELECT run_id, pos, a,
             sum(coalesce((a + prev_a) / 2, 0)) OVER (PARTITION BY run_id ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS velocity
      FROM (SELECT *, lag(a) OVER (PARTITION BY run_id ORDER BY pos) AS prev_a FROM d))
SELECT run_id, pos, a AS acceleration, velocity,
       sum(coalesce((velocity + prev_v) / 2, 0)) OVER (PARTITION BY run_id ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS displacement
FROM (SELECT *, lag(velocity) OVER (PARTITION BY run_id ORDER BY pos) AS prev_v FROM v)
"""


def integrate_signal(spark: SparkSession, data_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Integrate the signal twice over position by the trapezoid rule, restarting per run.

    With S and SS the running sums of a and of S, velocity = S - (a + a0) / 2
    and displacement = SS - (S + (i + 1) a0) / 2 - velocity / 2 exactly. Both
    running sums are block-wise (see ``ordering.blocked_running_sum``), so one
    long run is spread over many tasks; sums stay exact in integer and decimal.
    """
    clean = load_signal(spark, data_dir, block=block)
    a = F.coalesce(F.col("acoustic_data"), F.lit(0)).cast("bigint")
    d = clean.select("run_id", "pos", "offset", a.alias("a"))
    first = d.filter(F.col("offset") == 0).select("run_id", F.col("a").alias("a0"))
    d = blocked_running_sum(d, ["run_id"], "offset", "a", "S", block=block)
    d = d.withColumn("Sd", F.col("S").cast("decimal(38,0)"))
    d = blocked_running_sum(d, ["run_id"], "offset", "Sd", "SS", block=block)
    d = d.join(first, "run_id")
    v2 = F.col("S") * 2 - F.col("a") - F.col("a0")                       # 2 * velocity
    V2 = F.col("SS") * 2 - F.col("S") - (F.col("offset") + 1) * F.col("a0")  # 2 * sum of velocity
    disp4 = V2 * 2 - v2                                                   # 4 * displacement
    return d.select("run_id", "pos", F.col("a").cast("double").alias("acceleration"),
                    (v2.cast("double") / 2).alias("velocity"),
                    (disp4.cast("double") / 4).alias("displacement"))


CHANGE_POINTS_SQL = """
WITH d AS (SELECT DISTINCT run_id, pos, round_even(CAST(time_to_failure AS DOUBLE), 6) AS r
           FROM lab_signal WHERE time_to_failure IS NOT NULL),
l AS (SELECT *, lag(r) OVER (PARTITION BY run_id ORDER BY pos) AS prev FROM d)
SELECT run_id, pos, r AS value, prev AS prev_value FROM l WHERE prev IS NOT NULL AND r <> prev
"""


def change_points(spark: SparkSession, data_dir: str, digits: int = 6, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows whose countdown, rounded half to even, differs from the previous row's."""
    lab = read_table(spark, data_dir, "lab_signal").filter(F.col("time_to_failure").isNotNull())
    r = F.bround(F.col("time_to_failure").cast("double"), digits)
    d = distinct_by_key(lab.select("run_id", "pos", r.alias("value")), ["run_id", "pos"])
    d = carry_last_non_null(d, ["run_id"], "pos", "value", "prev_value", block=block)
    return d.filter(F.col("prev_value").isNotNull() & (F.col("value") != F.col("prev_value"))) \
        .select("run_id", "pos", "value", "prev_value")


# ---------------------------------------------------------------- overlapping segments

SEGMENT_OVERLAPPING_SQL = """
WITH dedup AS (SELECT DISTINCT run_id, pos, CAST(acoustic_data AS INTEGER) AS x,
                      CAST(time_to_failure AS DOUBLE) AS ttf FROM lab_signal),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1 AS off,
             count(*) OVER (PARTITION BY run_id) AS run_rows FROM dedup),
st AS (SELECT DISTINCT run_id, run_rows, unnest(range(0, run_rows - {size} + 1, {stride})) AS start FROM o
       WHERE run_rows >= {size})
SELECT st.run_id, st.start, count(o.x) AS n, avg(o.x) AS mean, stddev_samp(o.x) AS std,
       max(CASE WHEN o.off = st.start + {size} - 1 THEN o.ttf END) AS label
FROM st JOIN o ON o.run_id = st.run_id AND o.off BETWEEN st.start AND st.start + {size} - 1
GROUP BY st.run_id, st.start
"""


def segment_overlapping(spark: SparkSession, data_dir: str, size: int = SIZE, shifts: int = 8) -> DataFrame:
    """Segments starting every size div shifts samples (from 0), wholly inside
    the run: n, mean and sample std of the samples, label at the last offset.

    Rows are reduced once into blocks of g = gcd(size, stride) samples (exact
    integer count, sum and sum of squares); each segment is then a sum over
    size / g consecutive blocks of that small table, so no sample is copied
    into the several segments that cover it.
    """
    from math import gcd
    stride = size // shifts
    g = gcd(size, stride)
    per_seg, step = size // g, stride // g
    clean = load_signal(spark, data_dir)
    x = F.col("acoustic_data").cast("bigint")
    blocks = clean.withColumn("b", F.floor(F.col("offset") / g)).groupBy("run_id", "b").agg(
        F.count(x).alias("bn"), F.sum(x).alias("bs"), F.sum(x * x).alias("bq"),
        F.max_by(F.struct("time_to_failure"), "offset").getField("time_to_failure").alias("blast"),
        F.first("run_rows").alias("run_rows"))
    w = Window.partitionBy("run_id").orderBy("b").rowsBetween(0, per_seg - 1)
    agg = (blocks
           .withColumn("n", F.sum("bn").over(w)).withColumn("s", F.sum("bs").over(w))
           .withColumn("q", F.sum(F.col("bq").cast("decimal(38,0)")).over(w))
           .withColumn("label", F.last("blast").over(w))
           .filter((F.col("b") % step == 0) & (F.col("b") * g + size <= F.col("run_rows"))))
    n = F.col("n")
    var_num = n.cast("decimal(38,0)") * F.col("q") - F.col("s").cast("decimal(38,0)") * F.col("s")
    std = F.when(n >= 2, F.sqrt(var_num.cast("double") / (n * (n - 1)).cast("double")))
    return agg.select("run_id", (F.col("b") * g).cast("bigint").alias("start"), n.alias("n"),
                      safe_div(F.col("s").cast("double"), n).alias("mean"), std.alias("std"), "label")


# ---------------------------------------------------------------- formulas and reports

FORMULA_SCORE_SQL = SEGMENTS_CTE + """
SELECT run_id, segment,
       5.0 + 2.0 * tanh(-(stddev_samp(x) - 5) / 5) + 0.5 * tanh(avg(x) - 4.5)
           - 1.0 * tanh(count(*) FILTER (WHERE abs(x) > 500) / 100.0) AS prediction
FROM segs GROUP BY run_id, segment
"""


def segment_summary(segs: DataFrame, big: int = 500) -> DataFrame:
    """Basic statistics and magnitude features of each segment in one aggregation."""
    ax = F.abs(F.col("x"))
    return segs.groupBy(*SEG).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.sum(F.col("x").cast("bigint")).alias("sum"),
        F.max_by(F.struct("time_to_failure"), "pos").getField("time_to_failure").alias("label"),
        F.avg(ax).alias("abs_mean"), F.stddev_samp(ax).alias("abs_std"),
        F.count_if(ax > big).cast("bigint").alias("count_big"))


def tanh_formula(summary: DataFrame) -> DataFrame:
    """The closed-form tanh model of segment features (NULL if an input is NULL)."""
    pred = (F.lit(5.0) + 2.0 * F.tanh(-(F.col("std") - 5) / 5) + 0.5 * F.tanh(F.col("mean") - 4.5)
            - 1.0 * F.tanh(F.col("count_big") / 100.0))
    return summary.withColumn("prediction", pred)


def formula_score(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Apply 5 + 2 tanh(-(std - 5) / 5) + 0.5 tanh(mean - 4.5) - tanh(count_big / 100) to each segment."""
    return tanh_formula(segment_summary(load_segments(spark, data_dir, size))).select(*SEG, "prediction")


# Candidate formulas and their sizes in nodes, as the symbolic-regression ranking defines them.
FORMULA_CANDIDATES = [("mean", 1), ("std", 1), ("log(std)", 2), ("sqrt(abs(mean))", 3), ("10/std", 3)]

FORMULA_RANK_SQL = SEGMENTS_CTE + """,
s AS (SELECT avg(x) AS mean, stddev_samp(x) AS std, max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS label
      FROM segs GROUP BY run_id, segment),
f AS (SELECT label, mean AS f_mean, std AS f_std,
             CASE WHEN abs(std) < 0.001 THEN 0 ELSE ln(abs(std)) END AS f_log,
             sqrt(abs(abs(mean))) AS f_sqrt,
             CASE WHEN abs(std) < 0.001 THEN 1 ELSE 10 / std END AS f_div
      FROM s WHERE label IS NOT NULL),
m AS (SELECT 'mean' AS candidate, 1 AS size, avg(abs(label - f_mean)) AS mae FROM f
      UNION ALL SELECT 'std', 1, avg(abs(label - f_std)) FROM f
      UNION ALL SELECT 'log(std)', 2, avg(abs(label - f_log)) FROM f
      UNION ALL SELECT 'sqrt(abs(mean))', 3, avg(abs(label - f_sqrt)) FROM f
      UNION ALL SELECT '10/std', 3, avg(abs(label - f_div)) FROM f)
SELECT candidate, size, mae, mae + 0.01 * size AS score,
       CAST(row_number() OVER (ORDER BY mae + 0.01 * size, candidate) AS INTEGER) AS rank
FROM m
"""


def _protected(expr: str) -> F.Column:
    """The candidate formulas with protected log, root and division."""
    mean, std = F.col("mean"), F.col("std")
    if expr == "mean":
        return mean
    if expr == "std":
        return std
    if expr == "log(std)":
        return F.when(F.abs(std) < 0.001, F.lit(0.0)).otherwise(F.log(F.abs(std)))
    if expr == "sqrt(abs(mean))":
        return F.sqrt(F.abs(F.abs(mean)))
    if expr == "10/std":
        return F.when(F.abs(std) < 0.001, F.lit(1.0)).otherwise(F.try_divide(F.lit(10.0), std))
    raise ValueError(expr)


def formula_rank(spark: SparkSession, data_dir: str, size: int = SIZE, parsimony: float = 0.01) -> DataFrame:
    """Rank candidate formulas by MAE over all labelled segments plus parsimony x size.

    All candidates are scored in one aggregation over the segment table.
    """
    summ = segment_summary(load_segments(spark, data_dir, size)).filter(F.col("label").isNotNull())
    aggs = [F.avg(F.abs(F.col("label") - _protected(c))).alias(f"m{i}") for i, (c, _) in enumerate(FORMULA_CANDIDATES)]
    wide = summ.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("candidate"), F.lit(n).alias("size"), F.col(f"m{i}").alias("mae"))
            for i, (c, n) in enumerate(FORMULA_CANDIDATES)]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    long = long.withColumn("score", F.col("mae") + parsimony * F.col("size"))
    return long.withColumn("rank", F.row_number().over(Window.orderBy("score", "candidate")).cast("int"))


CORR_FEATURES = ["n", "mean", "std", "min", "max", "sum", "abs_mean", "abs_std", "count_big"]

RANK_CORRELATIONS_SQL = SEGMENTS_CTE + """,
s AS (SELECT CAST(count(x) AS DOUBLE) AS n, avg(x) AS mean, stddev_samp(x) AS std, CAST(min(x) AS DOUBLE) AS min,
             CAST(max(x) AS DOUBLE) AS max, CAST(sum(x) AS DOUBLE) AS sum, avg(abs(x)) AS abs_mean,
             stddev_samp(abs(x)) AS abs_std, CAST(count(*) FILTER (WHERE abs(x) > 500) AS DOUBLE) AS count_big,
             max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS label
      FROM segs GROUP BY run_id, segment),
u AS (UNPIVOT (SELECT * FROM s WHERE label IS NOT NULL)
      ON n, mean, std, min, max, sum, abs_mean, abs_std, count_big INTO NAME feature VALUE v),
c AS (SELECT feature,
             CASE WHEN stddev_samp(v) > 0 AND stddev_samp(label) > 0 THEN corr(v, label) END AS corr
      FROM u GROUP BY feature),
r AS (SELECT f.feature, c.corr,
             CAST(row_number() OVER (ORDER BY abs(c.corr) DESC NULLS LAST, f.feature) AS INTEGER) AS rank
      FROM (VALUES ('n'), ('mean'), ('std'), ('min'), ('max'), ('sum'), ('abs_mean'), ('abs_std'),
                   ('count_big')) f(feature) LEFT JOIN c USING (feature))
SELECT feature, corr, rank FROM r WHERE rank <= 12
"""


def pearson(a: F.Column, b: F.Column) -> F.Column:
    """Pearson correlation over rows where both are non-NULL; NULL if either is constant."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.try_divide(F.covar_samp(x, y), sx * sy))


def rank_correlations(spark: SparkSession, data_dir: str, size: int = SIZE, top: int = 12) -> DataFrame:
    """Segment features ranked by |Pearson correlation| with the label (top 12)."""
    summ = segment_summary(load_segments(spark, data_dir, size)).filter(F.col("label").isNotNull())
    wide = summ.agg(*[pearson(F.col(f), F.col("label")).alias(f) for f in CORR_FEATURES])
    long = wide.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("corr"))
                                           for f in CORR_FEATURES])).alias("r")).select("r.*")
    w = Window.orderBy(F.abs(F.col("corr")).desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)


REGRESSION_ERROR_REPORT_SQL = SEGMENTS_CTE + """,
p AS (SELECT max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS label,
             5.0 + 2.0 * tanh(-(stddev_samp(x) - 5) / 5) + 0.5 * tanh(avg(x) - 4.5)
                 - 1.0 * tanh(count(*) FILTER (WHERE abs(x) > 500) / 100.0) AS prediction
      FROM segs GROUP BY run_id, segment),
q AS (SELECT * FROM p WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT count(*) AS rows, avg(abs(prediction - label)) AS mae, avg((prediction - label) ^ 2) AS mse,
       sqrt(avg((prediction - label) ^ 2)) AS rmse,
       CASE WHEN sum((label - (SELECT avg(label) FROM q)) ^ 2) > 0
            THEN 1 - sum((prediction - label) ^ 2) / sum((label - (SELECT avg(label) FROM q)) ^ 2) END AS r2,
       avg(abs(prediction - label) / label) FILTER (WHERE label <> 0) AS rel_mean,
       quantile_cont(abs(prediction - label) / label, 0.5) FILTER (WHERE label <> 0) AS rel_median,
       max(abs(prediction - label) / label) FILTER (WHERE label <> 0) AS rel_max
FROM q
"""


def error_report(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE, R^2 and relative-error summary of (label, prediction) rows."""
    q = pairs.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(prediction) - F.col(label)
    rel = F.when(F.col(label) != 0, F.abs(err) / F.col(label))
    agg = q.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                F.sum(err * err).alias("sse"), (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
                F.avg(rel).alias("rel_mean"), F.percentile(rel, 0.5).alias("rel_median"), F.max(rel).alias("rel_max"))
    return agg.select("rows", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("sst") > 0, 1 - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
                      "rel_mean", "rel_median", "rel_max")


def regression_error_report(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Error metrics of the tanh formula's predictions against segment labels."""
    scored = tanh_formula(segment_summary(load_segments(spark, data_dir, size)))
    return error_report(scored)


SEGMENT_LINEAR_REGRESSION_SQL = SEGMENTS_CTE + """,
s AS (SELECT avg(x) AS m, stddev_samp(x) AS s, max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS y
      FROM segs GROUP BY run_id, segment),
t AS (SELECT * FROM s WHERE y IS NOT NULL AND m IS NOT NULL AND s IS NOT NULL),
c AS (SELECT var_pop(m) AS vmm, var_pop(s) AS vss, covar_pop(m, s) AS cms, covar_pop(m, y) AS cmy,
             covar_pop(s, y) AS csy, var_pop(y) AS vyy, avg(m) AS am, avg(s) AS "as", avg(y) AS ay FROM t),
k AS (SELECT *, vmm * vss - cms * cms AS det FROM c),
b AS (SELECT *, CASE WHEN abs(det) > 1e-12 * (vmm * vss) AND det <> 0 THEN (vss * cmy - cms * csy) / det END AS b1,
             CASE WHEN abs(det) > 1e-12 * (vmm * vss) AND det <> 0 THEN (vmm * csy - cms * cmy) / det END AS b2
      FROM k)
SELECT 'intercept' AS term, ay - b1 * am - b2 * "as" AS value FROM b
UNION ALL SELECT 'mean', b1 FROM b
UNION ALL SELECT 'std', b2 FROM b
UNION ALL SELECT 'r2', CASE WHEN vyy > 0 THEN (b1 * cmy + b2 * csy) / vyy END FROM b
"""


def least_squares_two(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """OLS of y on (1, x1, x2) in closed form from one aggregation of centred
    second moments; NULL coefficients if the design is singular."""
    c = df.agg(F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.covar_pop(x1, x2).alias("c12"),
               F.covar_pop(x1, y).alias("c1y"), F.covar_pop(x2, y).alias("c2y"), F.var_pop(y).alias("vyy"),
               F.avg(x1).alias("a1"), F.avg(x2).alias("a2"), F.avg(y).alias("ay"))
    det = F.col("v11") * F.col("v22") - F.col("c12") * F.col("c12")
    ok = (F.abs(det) > F.lit(1e-12) * F.col("v11") * F.col("v22")) & (det != 0)
    b1 = F.when(ok, F.try_divide(F.col("v22") * F.col("c1y") - F.col("c12") * F.col("c2y"), det))
    b2 = F.when(ok, F.try_divide(F.col("v11") * F.col("c2y") - F.col("c12") * F.col("c1y"), det))
    c = c.withColumn("b1", b1).withColumn("b2", b2)
    r2 = F.when(F.col("vyy") > 0, F.try_divide(F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y"), F.col("vyy")))
    rows = [F.struct(F.lit("intercept").alias("term"),
                     (F.col("ay") - F.col("b1") * F.col("a1") - F.col("b2") * F.col("a2")).alias("value")),
            F.struct(F.lit(x1).alias("term"), F.col("b1").alias("value")),
            F.struct(F.lit(x2).alias("term"), F.col("b2").alias("value")),
            F.struct(F.lit("r2").alias("term"), r2.alias("value"))]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def segment_linear_regression(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """OLS of the segment label on its mean and standard deviation, with R^2."""
    summ = sg.basic_stats(load_segments(spark, data_dir, size)).filter(
        F.col("label").isNotNull() & F.col("mean").isNotNull() & F.col("std").isNotNull())
    return least_squares_two(summ, "label", "mean", "std")


# ---------------------------------------------------------------- folds, stacking, lookup, cache

ASSIGN_FOLDS_SQL = SEGMENTS_CTE + """
SELECT run_id, segment,
       CAST((row_number() OVER (ORDER BY md5('42:' || run_id || ':' || segment), run_id, segment) - 1) % {k}
            AS INTEGER) AS fold
FROM (SELECT DISTINCT run_id, segment FROM segs)
"""


def fold_assignment(keys: DataFrame, key_cols: list[str], k: int = 5, seed: int = 42) -> DataFrame:
    """k near-equal folds in a seeded shuffled order: order by MD5('seed:key...'),
    ties by the key, number from 0, fold = position mod k."""
    ordered = keys.withColumn("__h", seeded_order_key(seed, *key_cols))
    pos = global_position(ordered, ["__h", *key_cols], out="__pos")
    return pos.select(*key_cols, (F.col("__pos") % k).cast("int").alias("fold"))


def assign_folds(spark: SparkSession, data_dir: str, size: int = SIZE, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign segments to k near-equal folds in a seeded shuffled order."""
    keys = load_segments(spark, data_dir, size).select(*SEG).distinct()
    return fold_assignment(keys, SEG, k, seed)


def test_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and sample std of each landed test segment over its distinct rows."""
    samples = read_table(spark, data_dir, "segment_samples").dropDuplicates(["seg_id", "pos"])
    return samples.groupBy("seg_id").agg(
        F.count("acoustic_data").alias("n"), F.avg("acoustic_data").alias("mean"),
        F.stddev_samp("acoustic_data").alias("std"))


UNION_TAGGED_SQL = SEGMENTS_CTE + """
SELECT 'train' AS tag, run_id || ':' || segment AS id, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS label
FROM segs GROUP BY run_id, segment
UNION ALL
SELECT 'test', seg_id, count(acoustic_data), avg(acoustic_data), stddev_samp(acoustic_data), NULL
FROM (SELECT DISTINCT seg_id, pos, acoustic_data FROM segment_samples) GROUP BY seg_id
"""


def union_tagged(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Training and test segment features stacked with a tag, duplicates kept."""
    train = sg.basic_stats(load_segments(spark, data_dir, size)).select(
        F.lit("train").alias("tag"), F.concat_ws(":", "run_id", "segment").alias("id"),
        "n", "mean", "std", "label")
    test = test_segment_stats(spark, data_dir).select(
        F.lit("test").alias("tag"), F.col("seg_id").alias("id"), "n", "mean", "std",
        F.lit(None).cast("double").alias("label"))
    return train.unionByName(test)


def split_tagged(stacked: DataFrame, tag: str) -> DataFrame:
    """Recover one input of ``union_tagged``."""
    return stacked.filter(F.col("tag") == tag).drop("tag")


TARGET_MEAN_LOOKUP_SQL = """
WITH l AS (SELECT acoustic_data AS v, avg(time_to_failure) AS m
           FROM (SELECT DISTINCT run_id, pos, acoustic_data, CAST(time_to_failure AS DOUBLE) AS time_to_failure
                 FROM lab_signal) WHERE acoustic_data IS NOT NULL GROUP BY acoustic_data),
s AS (SELECT DISTINCT seg_id, pos, acoustic_data FROM segment_samples)
SELECT seg_id, avg(l.m) AS prediction, count(*) FILTER (WHERE l.v IS NULL) AS unseen
FROM s LEFT JOIN l ON s.acoustic_data = l.v GROUP BY seg_id
"""


def value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-NULL countdown for each distinct non-NULL sample value.

    The key is a 16-bit sample, so the table has at most 65,536 rows whatever
    the input size: a proven bound, safe to broadcast. Partial aggregation
    before the shuffle keeps a hot sample value from overloading one task.
    """
    lab = distinct_by_key(read_table(spark, data_dir, "lab_signal"), ["run_id", "pos"])
    return (lab.filter(F.col("acoustic_data").isNotNull())
            .groupBy(F.col("acoustic_data").cast("int").alias("v"))
            .agg(F.avg(F.col("time_to_failure").cast("double")).alias("m")))


def target_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test segment as the mean, over its samples, of the mean
    countdown seen for that sample value; count the unseen values."""
    lookup = F.broadcast(value_lookup(spark, data_dir).withColumn("known", F.lit(True)))
    samples = read_table(spark, data_dir, "segment_samples").dropDuplicates(["seg_id", "pos"]) \
        .select("seg_id", F.col("acoustic_data").cast("int").alias("v"))
    joined = samples.join(lookup, "v", "left")
    return joined.groupBy("seg_id").agg(
        F.avg("m").alias("prediction"),
        F.count_if(F.col("known").isNull()).cast("bigint").alias("unseen"))


SIGNAL_FEATURE_CACHE_SQL = SEGMENTS_CTE + """
SELECT run_id, segment, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
       max(CASE WHEN seg_offset = {size} - 1 THEN ttf END) AS label
FROM segs GROUP BY run_id, segment
"""


def cached_segment_table(spark: SparkSession, data_dir: str, size: int = SIZE,
                         cache_dir: str | None = None) -> tuple[DataFrame, bool]:
    """The segment statistics table, built once per size and contents of the input, and reused.

    Returns the table and whether this call built it.
    """
    base = cache_dir or job_dir(spark, "segment_feature_cache")
    params = {"input": table_state(spark, data_dir, "lab_signal"), "size": size, "features": "stats-v1"}

    def build() -> DataFrame:
        return sg.basic_stats(load_segments(spark, data_dir, size)).select(
            "run_id", "segment", "n", "mean", "std", "min", "max", "label")

    return materialize(spark, base, params, build)


def signal_feature_cache(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Segment statistics stored under a fingerprint of their parameters and reused on later runs."""
    table, _ = cached_segment_table(spark, data_dir, size)
    return table

