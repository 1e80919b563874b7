"""Attach ordered samples to position ranges without comparing all pairs.

A range [start, start + length) of a series covers at most
ceil(length / bucket) + 1 buckets of ``bucket`` consecutive positions. Each
range is repeated once per bucket it covers, the samples are keyed by their
bucket, and an equi-join on (series, bucket) followed by the exact range test
pairs every sample with exactly the ranges that contain it. Work grows with
the number of (sample, containing range) pairs, never with samples × ranges,
and a long series is spread over many join keys, so no task holds a whole
series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_to_ranges(samples: DataFrame, ranges: DataFrame, by: list[str], position: str, start: str,
                     length: int, bucket: int | None = None) -> DataFrame:
    """Rows of ``samples`` joined to every row of ``ranges`` (same ``by`` keys)
    whose [start, start + length) holds the sample's ``position``.

    Adds ``__k``, the sample's place in its range (0 .. length - 1).
    """
    b = int(bucket or length)
    first = F.floor(F.col(start) / b).cast("bigint")
    last = F.floor((F.col(start) + (length - 1)) / b).cast("bigint")
    spread = ranges.withColumn("__bucket", F.explode(F.sequence(first, last)))
    keyed = samples.withColumn("__bucket", F.floor(F.col(position) / b).cast("bigint"))
    joined = keyed.join(spread, [*by, "__bucket"])
    k = F.col(position) - F.col(start)
    return joined.filter((k >= 0) & (k < length)).withColumn("__k", k).drop("__bucket")
