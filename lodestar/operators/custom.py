"""Run a caller's own function over windows or rolling frames of ordered series.

A series may hold a large share of all rows, so it is never gathered whole: windows
are groups of their own, and rolling frames are served in blocks of rows that overlap by
one frame.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

FRAME_BLOCK = 1 << 17  # rows whose frames are computed together, or one frame's width if that is more


def output_schema(keys: list[StructField], columns: str) -> StructType:
    """``keys`` followed by the caller's columns, given as DDL such as ``'mean double, rows long'``."""
    return StructType(keys + StructType.fromDDL(columns).fields)


def segment_apply(windows: DataFrame, by: list[str], order: str, function: Callable[[pd.DataFrame], Sequence],
                  columns: str) -> DataFrame:
    """One row for each group ``by``: its keys and what ``function`` returns for the group's rows in ``order``.

    ``function`` gets a pandas frame of the other columns and returns a value for each of ``columns``; None and
    NaN become NULL. A group must fit into a task. Tasks read sorted rows and call ``function`` whenever the key
    changes, so that many small groups cost little more than their calls.
    """
    schema = output_schema([windows.schema[c] for c in by], columns)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, by):
            yield pd.DataFrame([[*key, *function(group.drop(columns=by).reset_index(drop=True))]
                                for key, group in rows.groupby(by, sort=False)], columns=schema.names)

    return null_for_nan(windows.repartition(*by).sortWithinPartitions(*by, order).mapInPandas(call, schema), by)


def whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted rows again, but cut where a key ends; keys are never NULL."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if len(rows):
            last = int((rows[by] == rows[by].iloc[-1]).all(axis=1).sum())
            if last < len(rows):
                yield rows.iloc[:-last]
            held = rows.iloc[-last:]
    if held is not None:
        yield held


_LOADED: dict[str, Callable] = {}  # by call of batch_score, in each worker process


def batch_score(samples: DataFrame, key: str, order: str, value: str, model: bytes, load: Callable[[bytes], Callable],
                batch_size: int = 100, out: str = "prediction") -> DataFrame:
    """``key`` and a prediction for every series, by a model that was made elsewhere.

    ``load`` turns the content of the model's file into a function that takes a list of series, each an array of its
    ``value`` in ``order``, and returns a number for each. It is called once in every worker process, and then with
    ``batch_size`` series at a time, fewer at a task's end. NaN becomes NULL.
    """
    content, call_id = samples.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    schema = output_schema([samples.schema[key]], f"{out} double")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if call_id not in _LOADED:
            _LOADED.clear()
            _LOADED[call_id] = load(content.value)
        series = ((name, group.to_numpy()) for rows in whole_groups(batches, [key])
                  for name, group in rows.groupby(key, sort=False)[value])
        while batch := list(itertools.islice(series, batch_size)):
            names, values = zip(*batch)
            yield pd.DataFrame({key: names, out: np.asarray(_LOADED[call_id](list(values)), float)})

    placed = samples.select(key, order, value).repartition(key).sortWithinPartitions(key, order)
    return null_for_nan(placed.mapInPandas(call, schema), [key])


def null_for_nan(table: DataFrame, keys: list[str]) -> DataFrame:
    """NaN in floating-point columns other than ``keys`` stands for a missing value."""
    floats = {c for c, kind in table.dtypes if kind in ("double", "float") and c not in keys}
    return table.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in floats else F.col(c) for c in table.columns])


def rolling_apply(samples: DataFrame, by: list[str], keep: list[str], widths: Sequence[int],
                  function: Callable[[pd.DataFrame, int], pd.DataFrame], columns: str, offset: str = "offset",
                  block: int = FRAME_BLOCK) -> DataFrame:
    """One row for each sample and width whose frame, the sample and its ``width`` - 1 predecessors, is full.

    ``offset`` numbers a series' samples from 0 without gaps. ``function`` gets consecutive samples in order and a
    width, and returns a frame of ``columns`` with one row for each full frame among them, first to last. Use
    ``each_frame`` to turn a function of a single frame into such a one. The result has ``by``, ``keep``, ``width`` and ``columns``.
    """
    def blocks(width: int) -> Column:
        first, last = (F.floor((F.col(offset) + lead) / max(width, block)) for lead in (0, width - 1))
        return F.transform(F.sequence(first, last), lambda b: F.struct(F.lit(width).alias("width"), b.alias("__block")))

    placed = samples.select("*", F.inline(F.concat(*map(blocks, widths))))
    fields = [samples.schema[c] for c in [*by, *keep]]
    schema = output_schema([*fields, StructField("width", IntegerType())], columns)

    def call(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        width, at = keys[-2:]
        rows = rows.sort_values(offset, ignore_index=True)
        # Rows after the series' end belong to no sample: such a block only holds another one's lead.
        full = len(rows) - width + 1
        if full <= 0 or rows[offset].iloc[-1] < at * max(width, block):
            return pd.DataFrame(columns=schema.names)
        values = function(rows.drop(columns=["width", "__block"]), width)
        ends = rows[[*by, *keep]].iloc[width - 1:].reset_index(drop=True)
        return pd.concat([ends.assign(width=width), values.reset_index(drop=True)], axis=1)

    return null_for_nan(placed.groupBy(*by, "width", "__block").applyInPandas(call, schema), [*by, *keep])


def each_frame(column: str, function: Callable[[np.ndarray], Sequence], names: Sequence[str]):
    """A function for ``rolling_apply`` that calls ``function`` with the values of ``column`` in every single frame."""
    def call(rows: pd.DataFrame, width: int) -> pd.DataFrame:
        frames = np.lib.stride_tricks.sliding_window_view(rows[column].to_numpy(float, na_value=np.nan), width)
        return pd.DataFrame([function(frame) for frame in frames], columns=list(names))

    return call
