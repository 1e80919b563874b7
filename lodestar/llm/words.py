"""Words and word hashes of whole texts, shared by the corpus operators.

A word is a run of characters other than the space and the control characters
tab to carriage return; ``bytes.split()`` cuts UTF-8 text at exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered up to ``limit`` words at a time."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` consecutive word hashes."""
    out = words[:len(words) - width + 1].copy()
    for k in range(1, width):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += words[k:len(words) - width + 1 + k]
    return out


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    return [v or b"" for v in values.to_pylist()]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text",
             limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.fromiter((len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(
            batch.schema.get_field_index(column)).cast(pa.binary())), np.int64, batch.num_rows)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def key_remainder(key: str, modulus: int) -> Column:
    """A stable fold of a key: the CRC-32 of its decimal text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus
