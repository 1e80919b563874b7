"""Price jobs: from exported daily quotes to features, labels, forecasts and a
strategy report.

Per-symbol windows keep one symbol's days in one task. That is bounded by the
calendar (about 250 rows a year), not by the size of the table, so it holds
however many symbols and years the table grows to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.models.linear import fit_ols, predict_linear
from lodestar.operators.windows import PRICE_WIDTHS, rolling_quantiles, rolling_slopes, rolling_stats
from lodestar.plans.signal import pearson
from lodestar.session import job_dir, run_dir
from lodestar.sources.sinks import materialize, write_parquet
from lodestar.sources.tables import read_table, table_state

SYM = ["symbol"]

# ---------------------------------------------------------------- ingest

QUOTES_CTE = """
WITH q AS (
  SELECT DISTINCT symbol, quote_date, price, open, high, low, volume, change_pct FROM daily_quotes),
t AS (
  SELECT symbol, CAST(try_strptime(quote_date, '%b %d, %Y') AS DATE) AS date, open, high, low, price AS close,
         CASE WHEN volume = '-' THEN NULL
              WHEN volume LIKE '%K' THEN TRY_CAST(rtrim(volume, 'K') AS DOUBLE) * 1000
              WHEN volume LIKE '%M' THEN TRY_CAST(rtrim(volume, 'M') AS DOUBLE) * 1000000
              ELSE TRY_CAST(volume AS DOUBLE) END AS volume,
         TRY_CAST(rtrim(change_pct, '%') AS DOUBLE) AS change
  FROM q),
quotes AS (
  SELECT * EXCLUDE (rk), row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY close) AS rk FROM t WHERE date IS NOT NULL)
  WHERE rk = 1)
"""

QUOTES_INGEST_SQL = QUOTES_CTE + """
SELECT symbol, date, pos, open, high, low, close, volume, change FROM quotes
"""


def _volume(col: F.Column) -> F.Column:
    """'-' is unknown; a K or M suffix multiplies by a thousand or a million."""
    value = F.regexp_replace(col, "[KM]$", "").try_cast("double")
    return (F.when(col == "-", F.lit(None).cast("double"))
            .when(col.endswith("K"), value * 1000.0)
            .when(col.endswith("M"), value * 1_000_000.0)
            .otherwise(value))


def parse_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed quotes and the quarantine of rows whose date does not parse.

    Exact repeats count once, then one row per (symbol, date).
    """
    distinct = raw.dropDuplicates()
    typed = distinct.select(
        "symbol", F.try_to_date(F.col("quote_date"), "MMM dd, yyyy").alias("date"), "quote_date",
        "open", "high", "low", F.col("price").alias("close"), _volume(F.col("volume")).alias("volume"),
        F.regexp_replace("change_pct", "%$", "").try_cast("double").alias("change"))
    bad = typed.filter(F.col("date").isNull()).select("symbol", "quote_date")
    good = typed.filter(F.col("date").isNotNull()).drop("quote_date").dropDuplicates(["symbol", "date"])
    return good, bad


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated quotes with ``pos`` from 0 per symbol in date order."""
    good, _ = parse_quotes(read_table(spark, data_dir, "daily_quotes"))
    w = Window.partitionBy("symbol").orderBy("date")
    return good.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint")).select(
        "symbol", "date", "pos", "open", "high", "low", "close", "volume", "change")


def quotes_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load exported daily prices into a typed, de-duplicated, date-ordered table.

    Rows whose date does not parse go to a quarantine table beside it; the
    table is written partitioned by symbol and returned read back.
    """
    raw = read_table(spark, data_dir, "daily_quotes")
    good, bad = parse_quotes(raw)
    w = Window.partitionBy("symbol").orderBy("date")
    table = good.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint")).select(
        "symbol", "date", "pos", "open", "high", "low", "close", "volume", "change")
    base = out_path or run_dir(spark, "quotes_ingest")
    bad.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return write_parquet(table, f"{base}/quotes", partition_by=["symbol"])


# ---------------------------------------------------------------- ratios, labels, splits

PRICE_RATIOS_SQL = QUOTES_CTE + """
SELECT symbol, date,
       CASE WHEN close <> 0 THEN 100 * (high - close) / close END AS hl_pct,
       CASE WHEN open <> 0 THEN 100 * (close - open) / open END AS oc_pct,
       lead(close) OVER w AS next_close,
       CAST(CASE WHEN lead(close) OVER w IS NULL THEN NULL WHEN lead(close) OVER w >= close THEN 1 ELSE 0 END
            AS INTEGER) AS up,
       coalesce(close - lag(close) OVER w, 0) AS diff
FROM quotes WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""


def add_ratios(q: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    nxt = F.lead("close").over(w)
    return (q.withColumn("hl_pct", F.try_divide(100 * (F.col("high") - F.col("close")), F.col("close")))
            .withColumn("oc_pct", F.try_divide(100 * (F.col("close") - F.col("open")), F.col("open")))
            .withColumn("next_close", nxt)
            .withColumn("up", F.when(F.col("next_close").isNotNull(),
                                     (F.col("next_close") >= F.col("close")).cast("int")))
            .withColumn("diff", F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))))


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily range and body as percentages, the next close and its direction, and the change."""
    return add_ratios(load_quotes(spark, data_dir)).select(
        "symbol", "date", "hl_pct", "oc_pct", "next_close", "up", "diff")


LEAD_LABEL_SQL = QUOTES_CTE + """,
h AS (SELECT symbol, CAST(ceil(0.1 * count(*)) AS INTEGER) AS h FROM quotes GROUP BY symbol)
SELECT a.symbol, a.date, h.h, b.close AS label, b.close IS NULL AS forecast_set
FROM quotes a JOIN h USING (symbol) LEFT JOIN quotes b ON b.symbol = a.symbol AND b.pos = a.pos + h.h
"""


def add_lead_label(q: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Label each row with the close h = ceil(fraction n) rows later (a self-join
    on pos + h, since h differs by symbol)."""
    h = q.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) * fraction).cast("int").alias("h"))
    base = q.join(h, "symbol")
    ahead = q.select(F.col("symbol").alias("__tsym"), F.col("pos").alias("__tpos"), F.col("close").alias("label"))
    cond = (F.col("symbol") == F.col("__tsym")) & (F.col("__tpos") == F.col("pos") + F.col("h"))
    out = base.join(ahead, cond, "left")
    return out.drop("__tsym", "__tpos").withColumn("forecast_set", F.col("label").isNull())


def lead_label(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Close a fixed fraction of the series ahead; rows without one form the forecast set."""
    return add_lead_label(load_quotes(spark, data_dir), fraction).select(
        "symbol", "date", "h", "label", "forecast_set")


SPLIT_TAIL_SQL = QUOTES_CTE + """
SELECT symbol, date,
       CASE WHEN pos >= count(*) OVER (PARTITION BY symbol) - floor(0.2 * count(*) OVER (PARTITION BY symbol))
            THEN 'test' ELSE 'train' END AS split
FROM quotes
"""


def split_tail(spark: SparkSession, data_dir: str, test: float = 0.2) -> DataFrame:
    """The last floor(test n) days of each symbol are 'test', the rest 'train'."""
    q = load_quotes(spark, data_dir)
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return q.select("symbol", "date", F.when(F.col("pos") >= n - F.floor(n * test), F.lit("test"))
                    .otherwise(F.lit("train")).alias("split"))


TIME_SERIES_FOLDS_SQL = QUOTES_CTE + """,
b AS (SELECT symbol, count(*) // 6 AS b FROM quotes GROUP BY symbol)
SELECT q.symbol, q.date, f.fold,
       CASE WHEN q.pos < f.fold * b.b THEN 'train' ELSE 'test' END AS role
FROM quotes q JOIN b USING (symbol), (VALUES (1), (2), (3), (4), (5)) f(fold)
WHERE q.pos < (f.fold + 1) * b.b
"""


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds: fold f tests block [f b, (f + 1) b) and trains on all before it."""
    q = load_quotes(spark, data_dir)
    b = F.floor(F.count(F.lit(1)).over(Window.partitionBy("symbol")) / (k + 1))
    d = q.withColumn("b", b).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    d = d.filter(F.col("pos") < (F.col("fold") + 1) * F.col("b"))
    return d.select("symbol", "date", F.col("fold").cast("int"),
                    F.when(F.col("pos") < F.col("fold") * F.col("b"), F.lit("train")).otherwise(F.lit("test"))
                    .alias("role"))


# ---------------------------------------------------------------- rolling features

def _frames_sql(widths) -> str:
    vals = ", ".join(f"({w})" for w in widths)
    return f"""
f AS (SELECT a.symbol, a.date, w.width, b.open AS x
      FROM quotes a, (VALUES {vals}) w(width), quotes b
      WHERE b.symbol = a.symbol AND b.pos BETWEEN a.pos - w.width + 1 AND a.pos AND a.pos >= w.width - 1),
m AS (SELECT symbol, date, width, count(*) AS n, avg(x) AS mean, sum(x) AS sum, stddev_samp(x) AS std,
             var_samp(x) AS var, min(x) AS min, max(x) AS max FROM f GROUP BY ALL),
c AS (SELECT f.symbol, f.date, f.width, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3,
             avg(power(x - mean, 4)) AS m4
      FROM f JOIN m USING (symbol, date, width) GROUP BY ALL)"""


ROLLING_PRICE_STATS_SQL = QUOTES_CTE + "," + _frames_sql(PRICE_WIDTHS) + """
SELECT q.symbol, q.date, w.width, m.mean, m.sum, CASE WHEN w.width > 1 THEN m.std END AS std,
       CASE WHEN w.width > 1 THEN m.var END AS var, m.min, m.max,
       CASE WHEN w.width >= 3 AND c.m2 > 0 AND m.var > 0
            THEN c.m3 / power(c.m2, 1.5) * sqrt(m.n * (m.n - 1)) / (m.n - 2) END AS skew,
       CASE WHEN w.width >= 4 AND c.m2 > 0 AND m.var > 0
            THEN ((m.n + 1) * (c.m4 / (c.m2 * c.m2) - 3) + 6) * (m.n - 1) / ((m.n - 2) * (m.n - 3)) END AS kurt,
       CASE WHEN w.width > 1 AND m.std > 0 THEN 1.0 END AS autocorr
FROM quotes q CROSS JOIN (VALUES """ + ", ".join(f"({w})" for w in PRICE_WIDTHS) + """) w(width)
LEFT JOIN m ON m.symbol = q.symbol AND m.date = q.date AND m.width = w.width
LEFT JOIN c ON c.symbol = q.symbol AND c.date = q.date AND c.width = w.width
"""


def rolling_price_stats(spark: SparkSession, data_dir: str, widths=tuple(PRICE_WIDTHS)) -> DataFrame:
    """Trailing moving statistics of the open price for each width."""
    q = load_quotes(spark, data_dir)
    return rolling_stats(q, SYM, "pos", "open", list(widths), keep=["date"]).drop("pos")


ROLLING_QUANTILES_SQL = QUOTES_CTE + "\nUNION ALL\n".join(f"""
SELECT symbol, date, {w} AS width, q25, median, q75, q75 - q25 AS iqr FROM (
  SELECT symbol, date,
         CASE WHEN count(close) OVER fr = {w} THEN quantile_cont(close, 0.25) OVER fr END AS q25,
         CASE WHEN count(close) OVER fr = {w} THEN quantile_cont(close, 0.5) OVER fr END AS median,
         CASE WHEN count(close) OVER fr = {w} THEN quantile_cont(close, 0.75) OVER fr END AS q75
  FROM quotes WINDOW fr AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW))"""
                         for w in (5, 20, 60))


def rolling_quantiles_job(spark: SparkSession, data_dir: str, widths=(5, 20, 60)) -> DataFrame:
    """Trailing median, quartiles and IQR of the close price."""
    q = load_quotes(spark, data_dir)
    return rolling_quantiles(q, SYM, "pos", "close", list(widths), keep=["date"]).drop("pos")


ROLLING_TREND_SQL = QUOTES_CTE + "\nUNION ALL\n".join(f"""
SELECT symbol, date, {w} AS width,
       CASE WHEN count(close) OVER fr = {w} THEN regr_slope(close, pos) OVER fr END AS slope,
       CASE WHEN count(close) OVER fr = {w} THEN regr_slope(abs(close), pos) OVER fr END AS abs_slope
FROM quotes WINDOW fr AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"""
                                                      for w in (10, 50))


def rolling_trend(spark: SparkSession, data_dir: str, widths=(10, 50)) -> DataFrame:
    """Least-squares slope of close, and of |close|, on pos over each trailing frame."""
    q = load_quotes(spark, data_dir)
    return rolling_slopes(q, SYM, "pos", "close", "pos", list(widths), keep=["date"]).drop("pos")


PRICE_TREND_LINE_SQL = QUOTES_CTE + """
SELECT symbol, count(close) AS rows,
       CASE WHEN count(close) >= 2 THEN regr_slope(close, pos) END AS slope,
       CASE WHEN count(close) >= 2 THEN regr_intercept(close, pos) END AS intercept,
       CASE WHEN count(close) >= 2 AND var_pop(close) > 0 THEN power(corr(close, pos), 2) END AS r2
FROM quotes WHERE close IS NOT NULL GROUP BY symbol
"""


def price_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form least-squares line of close on position per symbol, with R^2."""
    q = load_quotes(spark, data_dir).filter(F.col("close").isNotNull())
    y, x = F.col("close"), F.col("pos").cast("double")
    two = F.count(y) >= 2
    r = pearson(y, x)
    return q.groupBy("symbol").agg(
        F.count(y).alias("rows"),
        F.when(two, F.regr_slope(y, x)).alias("slope"),
        F.when(two, F.regr_intercept(y, x)).alias("intercept"),
        F.when(two & (F.var_pop(y) > 0), r * r).alias("r2"))


# ---------------------------------------------------------------- strategy

EQUITY_CURVE_SQL = QUOTES_CTE + """,
tr AS (SELECT symbol, date, open, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prediction
       FROM quotes WHERE open IS NOT NULL AND close IS NOT NULL),
s AS (SELECT *, CASE WHEN prediction > open THEN 1 ELSE -1 END AS side FROM tr WHERE prediction IS NOT NULL),
b AS (SELECT *, 10000 * product(1 + side * 5 * (close - open) / close)
                    OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS balance FROM s),
e AS (SELECT *, coalesce(max(CASE WHEN balance < 1000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                    AS stopped FROM b)
SELECT symbol, date, CAST(side AS INTEGER) AS side, balance FROM e WHERE stopped = 0
"""


def equity_curve_of(rows: DataFrame, prediction: str, initial: float = 10_000.0, leverage: float = 5.0,
                    stop: float = 0.1) -> DataFrame:
    """Balance path of trading each row long (prediction > open) or short.

    Each traded row multiplies the balance by 1 + side * leverage * (close -
    open) / close; the curve ends on, and includes, the first row whose balance
    is below stop * initial. ``rows`` holds symbol, date, open, close and the
    prediction; rows without a prediction are not traded.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    traded = rows.filter(F.col(prediction).isNotNull()).withColumn(
        "side", F.when(F.col(prediction) > F.col("open"), F.lit(1)).otherwise(F.lit(-1)))
    factor = 1 + F.col("side") * leverage * F.try_divide(F.col("close") - F.col("open"), F.col("close"))
    curve = traded.withColumn("balance", initial * F.product(factor).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    below = (F.col("balance") < stop * initial).cast("int")
    curve = curve.withColumn("__stopped", F.coalesce(F.max(below).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                     F.lit(0)))
    return curve.filter(F.col("__stopped") == 0).drop("__stopped")


def naive_strategy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    q = load_quotes(spark, data_dir).filter(F.col("open").isNotNull() & F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("date")
    return q.withColumn("prediction", F.lag("close").over(w))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade each day against the previous close as a naive forecast, with leverage 5
    and a stop at a tenth of the starting balance."""
    return equity_curve_of(naive_strategy_rows(spark, data_dir), "prediction").select(
        "symbol", "date", F.col("side").cast("int"), "balance")


EQUITY_SUMMARY_SQL = EQUITY_CURVE_SQL.replace(
    "SELECT symbol, date, CAST(side AS INTEGER) AS side, balance FROM e WHERE stopped = 0",
    """, c AS (SELECT * FROM e WHERE stopped = 0),
d AS (SELECT *, balance - coalesce(lag(balance) OVER (PARTITION BY symbol ORDER BY date), 10000) AS delta FROM c)
SELECT symbol, max(balance) AS peak, arg_min(date, struct_pack(nb := -balance, d := date)) AS peak_date,
       coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS gain,
       coalesce(-sum(delta) FILTER (WHERE delta < 0), 0) AS loss,
       count(*) FILTER (WHERE close <> open) AS active_days,
       CASE WHEN count(*) FILTER (WHERE close <> open) > 0
            THEN (arg_max(balance, date) - 10000) / count(*) FILTER (WHERE close <> open) END AS per_day,
       CASE WHEN count(*) FILTER (WHERE close <> open) > 0
            THEN 30 * (arg_max(balance, date) - 10000) / count(*) FILTER (WHERE close <> open) END AS per_month
FROM d GROUP BY symbol""")


def summarize_curve(curve: DataFrame, initial: float = 10_000.0) -> DataFrame:
    """Peak and its first date, gains and losses between balances, active days and income per day."""
    w = Window.partitionBy("symbol").orderBy("date")
    d = curve.withColumn("delta", F.col("balance") - F.coalesce(F.lag("balance").over(w), F.lit(initial)))
    active = F.count_if(F.col("close") != F.col("open")).cast("bigint")
    out = d.groupBy("symbol").agg(
        F.max("balance").alias("peak"),
        F.min_by("date", F.struct((-F.col("balance")).alias("nb"), F.col("date").alias("d"))).alias("peak_date"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0.0)).alias("gain"),
        F.coalesce(-F.sum(F.when(F.col("delta") < 0, F.col("delta"))), F.lit(0.0)).alias("loss"),
        active.alias("active_days"),
        F.max_by("balance", "date").alias("final_balance"))
    per_day = F.when(F.col("active_days") > 0, F.try_divide(F.col("final_balance") - initial, F.col("active_days")))
    return out.withColumn("per_day", per_day).withColumn("per_month", 30 * F.col("per_day"))


def equity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each symbol's naive-forecast equity curve."""
    curve = equity_curve_of(naive_strategy_rows(spark, data_dir), "prediction")
    return summarize_curve(curve).select("symbol", "peak", "peak_date", "gain", "loss", "active_days",
                                         "per_day", "per_month")


# ---------------------------------------------------------------- forecasts

FORECAST_FEATURES = ["close", "hl_pct", "oc_pct"]


def business_days_after(date: F.Column, k: F.Column) -> F.Column:
    """The k-th weekday after ``date`` (a weekday; a weekend date counts from its Friday)."""
    wd = F.weekday(date)                     # Monday 0 .. Sunday 6
    base = F.when(wd > 4, F.date_sub(date, (wd - 4).cast("int"))).otherwise(date)
    w0 = F.least(wd, F.lit(4))
    days = k + 2 * F.floor((w0 + k) / 5)
    return F.date_add(base, days.cast("int"))


def scale_by_group(df: DataFrame, group: list[str], cols: list[str], fit_mask: F.Column) -> DataFrame:
    """Standardise ``cols`` per group with the mean and population std of the rows in ``fit_mask``."""
    w = Window.partitionBy(*group)
    out = df
    for c in cols:
        v = F.when(fit_mask, F.col(c))
        mean, std = F.avg(v).over(w), F.stddev_pop(v).over(w)
        out = out.withColumn(c + "_z", F.when(std > 0, F.try_divide(F.col(c) - mean, std)).otherwise(F.lit(0.0)))
    return out


def price_forecast(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Per-symbol OLS of the lead label on scaled close, range and body, applied
    to the forecast set, dated on the weekdays after the last observed date."""
    q = add_ratios(load_quotes(spark, data_dir))
    q = add_lead_label(q, fraction)
    q = scale_by_group(q, SYM, FORECAST_FEATURES, F.col("label").isNotNull())
    feats = [c + "_z" for c in FORECAST_FEATURES]
    coefs = fit_ols(q.filter(F.col("label").isNotNull()), SYM, feats, "label")
    unl = q.filter(F.col("forecast_set"))
    scored = predict_linear(unl, coefs, SYM, feats, "forecast")
    w = Window.partitionBy("symbol").orderBy("pos")
    last = q.groupBy("symbol").agg(F.max("date").alias("last_date"))
    scored = scored.withColumn("step", F.row_number().over(w).cast("int")).join(last, "symbol")
    return scored.select("symbol", "step", business_days_after(F.col("last_date"), F.col("step")).alias("date"),
                         "forecast")


def fit_quality(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """In-sample R^2 per symbol of the forecast model and of a fit on close alone."""
    q = add_ratios(load_quotes(spark, data_dir))
    q = add_lead_label(q, fraction).filter(F.col("label").isNotNull())
    q = scale_by_group(q, SYM, FORECAST_FEATURES, F.lit(True))
    feats = [c + "_z" for c in FORECAST_FEATURES]
    full = predict_linear(q, fit_ols(q, SYM, feats, "label"), SYM, feats, "p_full")
    full = predict_linear(full, fit_ols(q, SYM, ["close_z"], "label"), SYM, ["close_z"], "p_close")
    sst = F.sum((F.col("label") - F.col("__m")) ** 2)
    full = full.withColumn("__m", F.avg("label").over(Window.partitionBy("symbol")))
    return full.groupBy("symbol").agg(
        (1 - F.try_divide(F.sum((F.col("label") - F.col("p_full")) ** 2), sst)).alias("r2_full"),
        (1 - F.try_divide(F.sum((F.col("label") - F.col("p_close")) ** 2), sst)).alias("r2_close"))


STRATEGY_FEATURES = ["close", "open", "mean_5", "mean_10", "mean_20", "std_10", "max_20", "min_20"]


def strategy_features(q: DataFrame) -> DataFrame:
    """The row's own prices plus trailing statistics of the open (past only)."""
    stats = rolling_stats(q, SYM, "pos", "open", [5, 10, 20]).select("symbol", "pos", "width", "mean", "std",
                                                                      "max", "min")
    wide = stats.groupBy("symbol", "pos").agg(
        *[F.max(F.when(F.col("width") == w, F.col("mean"))).alias(f"mean_{w}") for w in (5, 10, 20)],
        F.max(F.when(F.col("width") == 10, F.col("std"))).alias("std_10"),
        F.max(F.when(F.col("width") == 20, F.col("max"))).alias("max_20"),
        F.max(F.when(F.col("width") == 20, F.col("min"))).alias("min_20"))
    return q.join(wide, ["symbol", "pos"])


def price_strategy_report(spark: SparkSession, data_dir: str, train_share: float = 0.8,
                          model_dir: str | None = None, out_path: str | None = None) -> DataFrame:
    """From raw quotes to a model-driven strategy report per symbol.

    A per-symbol least-squares model of the next close on the row's prices
    and trailing open statistics is fitted on each symbol's earlier 80 % of
    days, whose next closes lie in them too (reused from ``model_dir`` when a model for the same input and
    settings is stored there). On the later 20 % it predicts the next close;
    each test day is traded on the prediction made the day before, and the
    equity curve is summarised. Predictions joined to their rows are written
    as a table. One row per symbol: test rows, RMSE against the next close and
    the final balance.
    """
    q = load_quotes(spark, data_dir).filter(F.col("open").isNotNull() & F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("pos")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    q = q.withColumn("is_test", F.col("pos") >= F.floor(n * train_share)) \
        .withColumn("next_close", F.lead("close").over(w)).withColumn("learned", ~F.lead("is_test").over(w))
    feats = strategy_features(q)
    params = {"input": table_state(spark, data_dir, "daily_quotes"), "features": STRATEGY_FEATURES,
              "train_share": train_share, "model": "ols-v2"}
    base = model_dir or job_dir(spark, "price_strategy_models")
    coefs, _ = materialize(spark, base, params, lambda: fit_ols(
        feats.filter(F.col("learned") & F.col("next_close").isNotNull()), SYM, STRATEGY_FEATURES, "next_close"))
    scored = predict_linear(feats, coefs, SYM, STRATEGY_FEATURES, "pred_next")
    scored = scored.withColumn("prediction", F.lag("pred_next").over(w))
    path = out_path or run_dir(spark, "price_strategy_predictions")
    written = write_parquet(scored.select("symbol", "date", "pos", "open", "close", "next_close", "is_test",
                                          "pred_next", "prediction"), path)
    test = written.filter(F.col("is_test"))
    err = test.filter(F.col("next_close").isNotNull() & F.col("pred_next").isNotNull()).groupBy("symbol").agg(
        F.sqrt(F.avg((F.col("pred_next") - F.col("next_close")) ** 2)).alias("rmse"))
    rows = test.groupBy("symbol").agg(F.count(F.lit(1)).alias("test_rows"))
    curve = equity_curve_of(test.select("symbol", "date", "open", "close", "prediction"), "prediction")
    final = curve.groupBy("symbol").agg(F.max_by("balance", "date").alias("final_balance"))
    return rows.join(err, "symbol", "left").join(final, "symbol", "left").select(
        "symbol", "test_rows", "rmse", "final_balance")


def strategy_baseline_rmse(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """RMSE per symbol of predicting the next close by today's close on the test days."""
    q = load_quotes(spark, data_dir).filter(F.col("open").isNotNull() & F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("pos")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    q = q.withColumn("is_test", F.col("pos") >= F.floor(n * train_share)).withColumn("next_close", F.lead("close").over(w))
    return q.filter(F.col("is_test") & F.col("next_close").isNotNull()).groupBy("symbol").agg(
        F.sqrt(F.avg((F.col("close") - F.col("next_close")) ** 2)).alias("rmse_naive"))
