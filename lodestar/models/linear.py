"""Least squares per group from sufficient statistics.

Each group's normal equations X'X b = X'y are summed by one distributed
aggregation (partial sums per partition, so a hot group is combined before
the shuffle). Only the small per-group matrices reach Python, where a pandas
function solves them; the fitted coefficients are then joined back to score
rows. No group's raw rows are ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ols(df: DataFrame, group: list[str], features: list[str], label: str, ridge: float = 0.0,
            weight: str | None = None) -> DataFrame:
    """Coefficients ``coef`` (intercept first, then ``features``) per group.

    Rows with a NULL feature or label are skipped. ``ridge`` adds a small L2
    penalty on the non-intercept terms; 0 gives ordinary least squares (a
    minimum-norm solution if the design is singular). ``weight`` names a column
    of row weights (weighted least squares).
    """
    cols = ["__one"] + features
    clean = df.filter(F.col(label).isNotNull())
    for f in features:
        clean = clean.filter(F.col(f).isNotNull())
    clean = clean.withColumn("__one", F.lit(1.0))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(w * F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double"))
                        .alias(f"__xx_{i}_{j}"))
        aggs.append(F.sum(w * F.col(cols[i]).cast("double") * F.col(label).cast("double")).alias(f"__xy_{i}"))
    sums = clean.groupBy(*group).agg(*aggs)
    schema = ", ".join([f"`{g}` {sums.schema[g].dataType.simpleString()}" for g in group]
                       + ["coef array<double>", "rows bigint"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            xtx = np.zeros((k, k))
            xty = np.zeros(k)
            for i in range(k):
                for j in range(i, k):
                    xtx[i, j] = xtx[j, i] = r[f"__xx_{i}_{j}"]
                xty[i] = r[f"__xy_{i}"]
            if ridge > 0:
                xtx[1:, 1:] += ridge * np.eye(k - 1)
            coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
            row = {g: r[g] for g in group}
            row["coef"] = [float(c) for c in coef]
            row["rows"] = int(r["__n"])
            out.append(row)
        return pd.DataFrame(out, columns=group + ["coef", "rows"])

    return sums.groupBy(*group).applyInPandas(solve, schema=schema)


def predict_linear(df: DataFrame, coefs: DataFrame, group: list[str], features: list[str],
                   out: str = "prediction") -> DataFrame:
    """Score rows with per-group coefficients from ``fit_ols`` (one small row per
    group, joined by key)."""
    joined = df.join(coefs.select(*group, "coef"), group, "left")
    pred = F.col("coef")[0]
    for i, f in enumerate(features, start=1):
        pred = pred + F.col("coef")[i] * F.col(f).cast("double")
    return joined.withColumn(out, pred).drop("coef")


def fit_lad(df: DataFrame, group: list[str], features: list[str], label: str, iterations: int = 30,
            eps: float = 1e-6) -> DataFrame:
    """Least-absolute-deviation coefficients per group (same layout as ``fit_ols``).

    Iteratively reweighted least squares: start from the least-squares fit, then
    refit with row weights 1 / max(|residual|, eps). Each step is one distributed
    aggregation of the weighted normal equations; the coefficients, one small row
    per group, are fetched after each so that the plan does not grow with the steps.
    """
    def fetched(coefs: DataFrame) -> DataFrame:
        return df.sparkSession.createDataFrame(coefs.collect(), coefs.schema)

    coefs = fetched(fit_ols(df, group, features, label))
    for _ in range(iterations):
        scored = predict_linear(df, coefs, group, features, "__fit")
        weighted = scored.withColumn(
            "__w", 1.0 / F.greatest(F.abs(F.col(label).cast("double") - F.col("__fit")), F.lit(eps)))
        coefs = fetched(fit_ols(weighted, group, features, label, weight="__w"))
    return coefs
