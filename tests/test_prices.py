"""Price jobs against DuckDB statements of the same results, plus the strategy
example and the forecast's fit property."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match
from lodestar.plans import prices as px
from lodestar.sources.tables import SCHEMAS

KEY = ["symbol", "date"]


@pytest.mark.parametrize("job,sql,key", [
    (px.quotes_ingest, px.QUOTES_INGEST_SQL, KEY),
    (px.price_ratios, px.PRICE_RATIOS_SQL, KEY),
    (px.lead_label, px.LEAD_LABEL_SQL, KEY),
    (px.split_tail, px.SPLIT_TAIL_SQL, KEY),
    (px.time_series_folds, px.TIME_SERIES_FOLDS_SQL, KEY + ["fold"]),
    (px.rolling_quantiles_job, px.ROLLING_QUANTILES_SQL, KEY + ["width"]),
    (px.rolling_trend, px.ROLLING_TREND_SQL, KEY + ["width"]),
    (px.price_trend_line, px.PRICE_TREND_LINE_SQL, ["symbol"]),
    (px.equity_curve, px.EQUITY_CURVE_SQL, KEY),
    (px.equity_summary, px.EQUITY_SUMMARY_SQL, ["symbol"]),
])
def test_price_jobs_match_sql(spark, odd, job, sql, key):
    assert_frames_match(job(spark, odd), sql, odd, key, rel=1e-6, abs_=1e-6, min_rows=1)


def test_rolling_price_stats_match_brute_force(spark, sf01):
    assert_frames_match(px.rolling_price_stats(spark, sf01), px.ROLLING_PRICE_STATS_SQL, sf01,
                        KEY + ["width"], rel=1e-6, abs_=1e-6, min_rows=1000)




def test_equity_example(spark):
    rows = spark.createDataFrame(
        [("S", "2020-01-01", 100.0, 125.0, 110.0), ("S", "2020-01-02", 110.0, 100.0, 120.0),
         ("S", "2020-01-03", 81.0, 100.0, 70.0), ("S", "2020-01-06", 100.0, 110.0, 120.0)],
        "symbol string, date string, open double, close double, prediction double").withColumn(
        "date", F.to_date("date"))
    curve = px.equity_curve_of(rows, "prediction").orderBy("date").collect()
    assert [r["balance"] for r in curve] == pytest.approx([20000, 10000, 500])


def test_forecast_beats_close_only_fit(spark, sf01):
    fq = px.fit_quality(spark, sf01).collect()
    assert fq and all(r["r2_full"] >= r["r2_close"] - 1e-6 for r in fq)
    fc = px.price_forecast(spark, sf01)
    n = px.lead_label(spark, sf01).filter("forecast_set").count()
    assert fc.count() == n
    assert fc.filter(F.dayofweek("date").isin(1, 7)).count() == 0


def test_strategy_report_quality(spark, sf01, tmp_path):
    rep = px.price_strategy_report(spark, sf01, model_dir=str(tmp_path / "m"), out_path=str(tmp_path / "p"))
    base = {r["symbol"]: r["rmse_naive"] for r in px.strategy_baseline_rmse(spark, sf01).collect()}
    rows = rep.collect()
    assert rows
    for r in rows:
        assert r["rmse"] <= 1.05 * base[r["symbol"]]
    again = px.price_strategy_report(spark, sf01, model_dir=str(tmp_path / "m"), out_path=str(tmp_path / "p2"))
    assert sorted(again.collect()) == sorted(rows)


def test_strategy_learns_from_training_days_only(spark, tmp_path):
    # Made-up quotes; in one of the two tables, prices jump on the first test day.
    start = datetime.date(2020, 1, 1)
    for name, jump in (("calm", 0.0), ("wild", 1000.0)):
        rows = []
        for day in range(200):
            price = 50.0 + (day * 7 % 13) + (jump if day >= 160 else 0)
            rows.append(("s", (start + datetime.timedelta(day)).strftime("%b %d, %Y"), price, price - 1, price + 2, price - 3, "-", "0%"))
        spark.createDataFrame(rows, SCHEMAS["daily_quotes"]).write.parquet(f"{tmp_path}/{name}/daily_quotes.parquet")
        px.price_strategy_report(spark, f"{tmp_path}/{name}", model_dir=f"{tmp_path}/{name}-model", out_path=f"{tmp_path}/{name}-out")
    calm, wild = (spark.read.parquet(f"{tmp_path}/{name}-out").where("not is_test").orderBy("pos").select("pred_next").toPandas()
                  for name in ("calm", "wild"))
    assert len(calm) == 160 and calm["pred_next"].notna().any()
    assert calm["pred_next"].to_numpy() == pytest.approx(wild["pred_next"].to_numpy(), nan_ok=True)
