"""Column expressions shared by the operators. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_int(text: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of the MD5 of ``text`` (UTF-8), as an integer.

    A stable, seedable pseudo-random number that is independent of
    partitioning and equal to what any SQL engine with ``md5`` computes.
    """
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def seeded_text(seed, *parts) -> Column:
    """'seed:part1:part2...' in decimal, the text that seeded hashes are taken of."""
    items = [F.lit(str(seed))] + [col(p).cast("string") for p in parts]
    return F.concat_ws(":", *items)


def safe_div(num, den) -> Column:
    """num / den, NULL where den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col(num), col(den))


def corrected_skew(m2: Column, m3: Column, n: Column) -> Column:
    """Bias-corrected sample skewness G1 from central moments m2, m3 (divided by n).

    G1 = m3 / m2^1.5 * sqrt(n (n - 1)) / (n - 2); NULL if n < 3 or m2 = 0.
    """
    return F.when((n >= 3) & (m2 > 0),
                  m3 / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurt(m2: Column, m4: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from central moments m2, m4 (divided by n).

    G2 = ((n + 1) (m4 / m2^2 - 3) + 6) (n - 1) / ((n - 2) (n - 3)); NULL if n < 4 or m2 = 0.
    """
    return F.when((n >= 4) & (m2 > 0),
                  ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def skew_from_raw_sums(n, s1, s2, s3) -> Column:
    """Corrected skewness from power sums (used over rolling frames, where
    central moments are not directly available)."""
    n = col(n)
    mean = col(s1) / n
    m2 = col(s2) / n - mean * mean
    m3 = col(s3) / n - 3 * mean * col(s2) / n + 2 * mean * mean * mean
    return corrected_skew(m2, m3, n)


def finite_or_null(c) -> Column:
    """NaN and +-infinity become NULL, so that every aggregate skips them."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)


def interpolated_percentiles(c, probs) -> Column:
    """Exact linearly interpolated quantiles (position p * (n - 1)) of a group."""
    return F.percentile(col(c), F.array(*[F.lit(float(p)) for p in probs]))
