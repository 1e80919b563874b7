"""Statistics of all sliding frames of a series at once, in time that hardly depends on their width."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


class OrderStatistics:
    """The k-th smallest value of any range of whole numbers.

    Values are replaced by their ranks, and ranks are split by one bit after the other. For
    each bit, running counts of zeros tell how many values of a range go either way, so a look-up
    takes as many steps as the ranks have bits, for all ranges together.
    """

    def __init__(self, values: np.ndarray, present: np.ndarray):
        self.values = np.unique(values[present])
        ranks = np.where(present, np.searchsorted(self.values, values), len(self.values))
        self.bits = list(range(len(self.values).bit_length() - 1, -1, -1))
        self.zeros = []
        for bit in self.bits:
            one = (ranks >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            ranks = np.concatenate([ranks[~one], ranks[one]])
        self.values = np.append(self.values.astype(float), np.nan)  # missing values come last

    def smallest(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` others before it in [start, end); NaN where there are too few."""
        rank = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            low, high = zeros[start], zeros[end]
            one = k >= high - low
            k = np.where(one, k - (high - low), k)
            start = np.where(one, zeros[-1] + start - low, low)
            end = np.where(one, zeros[-1] + end - high, high)
            rank += one.astype(np.int64) << bit
        return self.values[np.minimum(rank, len(self.values) - 1)]

    def quantile(self, start: np.ndarray, end: np.ndarray, count: np.ndarray, p: float) -> np.ndarray:
        """Linearly interpolated quantile of the ``count`` present values of each range."""
        place = p * np.maximum(count - 1, 0)
        below = np.floor(place).astype(np.int64)
        low = self.smallest(start, end, below)
        high = self.smallest(start, end, np.minimum(below + 1, np.maximum(count - 1, 0)))
        return low + (place - below) * (high - low)


def sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum of every full frame, from one running sum: exact for whole numbers."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[width:] - total[:-width]


def sliding_moments(values: np.ndarray, widths: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``width``, and the mean and the sum of squared deviations of every full frame, for each width that fits.

    Frames of 1, 2, 4, ... values are merged pairwise, and a width is made up of such frames.
    Only squares are added, so that no precision is lost however far the values are from zero.
    """
    def merge(a: tuple, b: tuple, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray]:
        gap = b[0] - a[0]
        return a[0] + gap * (n_b / (n_a + n_b)), a[1] + b[1] + gap * gap * (n_a * n_b / (n_a + n_b))

    widths = [w for w in widths if w <= len(values)]
    made = dict.fromkeys(widths, (0, None))
    base = float(values[0]) if len(values) else 0.0
    power, part = 1, (values - base, np.zeros(len(values)))
    while widths and power <= max(widths):
        for width in widths:
            if width & power:
                size, frames = made[width]
                places = len(values) - size - power + 1
                later = tuple(v[size:size + places] for v in part)
                made[width] = size + power, later if frames is None else merge(
                    tuple(v[:places] for v in frames), later, size, power)
        part = merge(tuple(v[:max(len(v) - power, 0)] for v in part), tuple(v[power:] for v in part), power, power)
        power *= 2
    for width in widths:
        mean, squares = made[width][1]
        yield width, mean + base, squares


def corrected_shape(values: np.ndarray, highest: int = 4) -> tuple[float, float, list[float]]:
    """Bias-corrected skewness and excess kurtosis, and the central moments from the second to the ``highest``."""
    n = len(values)
    away = values - values.mean() if values.min() < values.max() else np.zeros(n)
    power, moments = away, []
    for _ in range(2, highest + 1):
        power = power * away
        moments.append(float(power.mean()))
    skew = kurt = np.nan
    if moments[0] > 0 and n > 2:
        skew = moments[1] / moments[0] ** 1.5 * np.sqrt(n * (n - 1)) / (n - 2)
    if moments[0] > 0 and n > 3:
        kurt = ((n + 1) * (moments[2] / moments[0] ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return float(skew), float(kurt), moments
