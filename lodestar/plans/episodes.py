"""Logged control episodes and landed index-series responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.ordering import split_by_hash
from lodestar.session import job_dir, run_dir
from lodestar.sources.sinks import fingerprint, upsert
from lodestar.sources.tables import read_table

# ---------------------------------------------------------------- episodes

EPISODES_CTE = """
WITH s AS (SELECT DISTINCT ON (episode_id, step) * FROM episode_steps),
sc AS (SELECT episode_id, sum(reward) AS score FROM s GROUP BY episode_id)
"""

EPISODE_TRAINING_SET_SQL = EPISODES_CTE + """
SELECT episode_id, step, observation, action, CASE WHEN action = 0 THEN [1, 0] ELSE [0, 1] END AS target FROM (
  SELECT s.episode_id, s.step, lag(s.observation) OVER (PARTITION BY s.episode_id ORDER BY s.step) AS observation,
         s.action FROM s JOIN sc USING (episode_id) WHERE sc.score >= 50)
WHERE step >= 1
"""


def load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (episode_id, step) rows; equal keys are exact copies."""
    return read_table(spark, data_dir, "episode_steps").dropDuplicates(["episode_id", "step"])


def episode_scores(steps: DataFrame) -> DataFrame:
    return steps.groupBy("episode_id").agg(F.sum("reward").alias("score"))


def episode_training_set(spark: SparkSession, data_dir: str, min_score: float = 50.0) -> DataFrame:
    """Steps of episodes scoring at least ``min_score``, each action paired with the
    observation before it and a one-hot target. Episodes are short (bounded by
    the environment's step limit), so the per-episode window stays small."""
    steps = load_steps(spark, data_dir)
    good = episode_scores(steps).filter(F.col("score") >= min_score).select("episode_id")
    kept = steps.join(good, "episode_id", "left_semi")
    w = Window.partitionBy("episode_id").orderBy("step")
    paired = kept.withColumn("prev_obs", F.lag("observation").over(w)).filter(F.col("step") >= 1)
    target = F.when(F.col("action") == 0, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    return paired.select("episode_id", "step", F.col("prev_obs").alias("observation"), "action",
                         target.alias("target"))


EPISODE_SCORE_HISTOGRAM_SQL = EPISODES_CTE + """,
r AS (SELECT min(score) AS lo, max(score) AS hi FROM sc),
b AS (SELECT score, lo, hi, CASE WHEN hi = lo THEN 0 ELSE least(floor((score - lo) / ((hi - lo) / 10)), 9) END AS bin
      FROM sc, r)
SELECT CAST(bin AS INTEGER) AS bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 10 AS low,
       any_value(lo) + (bin + 1) * (any_value(hi) - any_value(lo)) / 10 AS high, count(*) AS episodes,
       avg(score) AS mean, quantile_cont(score, 0.5) AS median
FROM b GROUP BY bin
"""


def episode_score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Episode scores in equal-width bins from the smallest to the largest score
    (the last bin closed), with count, mean and interpolated median per bin."""
    scores = episode_scores(load_steps(spark, data_dir))
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    if lo is None:
        return scores.sparkSession.createDataFrame(
            [], "bin int, low double, high double, episodes bigint, mean double, median double")
    width = (hi - lo) / bins
    b = F.lit(0) if hi == lo else F.least(F.floor((F.col("score") - lo) / width), F.lit(bins - 1))
    out = scores.withColumn("bin", b.cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("episodes"), F.avg("score").alias("mean"),
        F.percentile("score", 0.5).alias("median"))
    return out.select("bin", (F.lit(lo) + F.col("bin") * width).alias("low"),
                      (F.lit(lo) + (F.col("bin") + 1) * width).alias("high"), "episodes", "mean", "median")


SPLIT_BY_GROUP_SQL = """
SELECT DISTINCT episode_id, step,
       CASE WHEN ('0x' || substr(md5('42:' || episode_id), 1, 8))::BIGINT % 100 < 20 THEN 'test' ELSE 'train' END
           AS split
FROM episode_steps
"""


def split_by_group(spark: SparkSession, data_dir: str, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Seeded 80/20 hold-out by whole episode: all steps of an episode share a side."""
    steps = load_steps(spark, data_dir).select("episode_id", "step")
    return split_by_hash(steps, seed, ["episode_id"], test_percent)


# ---------------------------------------------------------------- index series

INDEX_SERIES_INGEST_SQL = """
WITH ok AS (SELECT response_id, fetched_at, unnest(results.series) AS s,
                   generate_subscripts(results.series, 1) AS si FROM series_responses
            WHERE status = 'REQUEST_SUCCEEDED' AND results IS NOT NULL),
obs AS (SELECT response_id, fetched_at, si, s.seriesID AS series_id, unnest(s.data) AS d,
               generate_subscripts(s.data, 1) AS di FROM ok),
m AS (SELECT series_id, TRY_CAST(d.year AS INTEGER) AS year, CAST(substr(d.period, 2) AS INTEGER) AS month,
             TRY_CAST(d.value AS DOUBLE) AS value, fetched_at, response_id, si, di
      FROM obs WHERE d.period IN ('M01','M02','M03','M04','M05','M06','M07','M08','M09','M10','M11','M12'))
SELECT series_id, year, month, arg_max(struct_pack(v := value), (fetched_at, response_id, -si, -di)).v AS value,
       max(fetched_at) AS fetched_at
FROM m GROUP BY series_id, year, month
"""

MONTHS = [f"M{m:02d}" for m in range(1, 13)]


def monthly_observations(responses: DataFrame) -> DataFrame:
    """Successful responses flattened to monthly observations (annual and
    half-year periods dropped); '-' or other text becomes NULL."""
    ok = responses.filter((F.col("status") == "REQUEST_SUCCEEDED") & F.col("results").isNotNull())
    series = ok.select("response_id", "fetched_at", F.posexplode("results.series").alias("si", "s"))
    obs = series.select("response_id", "fetched_at", "si", F.col("s.seriesID").alias("series_id"),
                        F.posexplode("s.data").alias("di", "d"))
    return obs.filter(F.col("d.period").isin(MONTHS)).select(
        "series_id", F.col("d.year").try_cast("int").alias("year"),
        F.substring("d.period", 2, 2).cast("int").alias("month"),
        F.col("d.value").try_cast("double").alias("value"), "fetched_at", "response_id", "si", "di")


def latest_observations(obs: DataFrame) -> DataFrame:
    """The observation from the latest fetch of each (series, year, month), ties by
    the larger response id, then by the first listing within the response
    (responses list observations newest first)."""
    order = F.struct("fetched_at", "response_id", (-F.col("si")).alias("si"), (-F.col("di")).alias("di"))
    return obs.groupBy("series_id", "year", "month").agg(
        F.max_by(F.struct("value", "fetched_at", "response_id"), order).alias("w")
    ).select("series_id", "year", "month", "w.value", "w.fetched_at", "w.response_id")


def index_series_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        text_dir: str | None = None) -> DataFrame:
    """Flatten landed index-series responses into monthly observations, keeping
    the latest fetched value of each.

    The observations are merged by key into a stored table (a newer stored
    fetch is never replaced by an older one), and one text table per series is
    written (CSV, one folder per series). Returns the merged table.
    """
    latest = latest_observations(monthly_observations(read_table(spark, data_dir, "series_responses")))
    base = table_dir or f"{job_dir(spark, 'index_series')}/fp={fingerprint({'input': data_dir})}"
    merged = upsert(spark, latest, f"{base}/table", ["series_id", "year", "month"], order=["fetched_at", "response_id"])
    out = text_dir or run_dir(spark, "index_series_text")
    # One task writes a whole series, which has at most twelve rows a year, so files grow with the series alone.
    merged.repartition("series_id").write.mode("errorifexists").partitionBy("series_id").option("header", True).csv(out)
    return merged.select("series_id", "year", "month", "value", "fetched_at")


INDEX_INFLATION_SQL = "WITH o AS (" + INDEX_SERIES_INGEST_SQL + """)
SELECT o.series_id, o.year, o.month, o.value, CASE WHEN p.value <> 0 THEN 100 * (o.value / p.value - 1) END AS monthly_change,
       CASE WHEN q.value <> 0 THEN 100 * (o.value / q.value - 1) END AS yearly_change, a.year_average
FROM o LEFT JOIN o p ON p.series_id = o.series_id AND 12 * p.year + p.month = 12 * o.year + o.month - 1
       LEFT JOIN o q ON q.series_id = o.series_id AND q.year = o.year - 1 AND q.month = o.month
       LEFT JOIN (SELECT series_id, year, avg(value) AS year_average FROM o GROUP BY 1, 2 HAVING count(value) = 12) a
              ON a.series_id = o.series_id AND a.year = o.year
"""


def index_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast does each index rise? Change to the month before and to the year before in percent, with yearly averages.

    A change is NULL if either month is missing or unknown, or if the earlier value is 0; an average needs all twelve months.
    """
    latest = latest_observations(monthly_observations(read_table(spark, data_dir, "series_responses")))
    months = Window.partitionBy("series_id").orderBy(F.col("year") * 12 + F.col("month"))

    def change(back: int) -> F.Column:
        earlier = F.first("value").over(months.rangeBetween(-back, -back))
        return 100 * (F.try_divide("value", earlier) - 1)

    year = Window.partitionBy("series_id", "year")
    return latest.select("series_id", "year", "month", "value", change(1).alias("monthly_change"), change(12).alias("yearly_change"),
                         F.when(F.count("value").over(year) == 12, F.avg("value").over(year)).alias("year_average"))
