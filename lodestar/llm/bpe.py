"""Byte-level BPE encoding and decoding of texts of any length.

A text is encoded as a tree: halves are encoded on their own and joined by
encoding only a window around the seam anew. The window grows until both its
ends lie where a letter or digit meets a space. No piece of the split pattern
reaches across such a place, so the tokens outside the window can't change.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.words import by_bytes

# The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# White space as the pattern knows it, in runs that its look-ahead would take too deep.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes by ranks; texts over ``leaf`` characters go through the tree."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = 1024):
        self.leaf = leaf
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> list[int]:
        """Token ids. A long run of white space is one piece, but for its last character if text follows."""
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))
            ids += self._encode(text, start, run.start())
            ids += self.plain._encode_single_piece(text[run.start():end])
            start = end
        return ids + self._encode(text, start, len(text))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of any part of an encoding; parts concatenate."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.plain.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, end)
        low, high = self._window(text, start, seam, end)
        keep = len(left) - self._cover(reversed(left), len(text[low:seam].encode()))
        skip = self._cover(right, len(text[seam:high].encode()))
        return left[:keep] + self.plain.encode_ordinary(text[low:high]) + right[skip:]

    @staticmethod
    def _window(text: str, start: int, seam: int, end: int) -> tuple[int, int]:
        """The nearest places on both sides of ``seam`` that no piece crosses."""
        def closed(at: int) -> bool:
            return text[at] in " \n" and text[at - 1].isalnum()

        low = next((p for p in range(seam, start, -1) if closed(p)), start)
        return low, next((p for p in range(seam, end) if closed(p)), end)

    def _cover(self, ids, size: int) -> int:
        """How many of ``ids`` make up ``size`` bytes."""
        count = 0
        while size > 0:
            size -= len(self.tokens[next(ids) if hasattr(ids, "__next__") else ids[count]])
            count += 1
        return count


def encoded(batches: Iterator[pa.RecordBatch], codec: Codec) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, the text ``__text``, has become ``token_ids``."""
    for batch in by_bytes(batches, "__text"):
        ids = [np.array(codec.encode(text or ""), np.int32) for text in batch.column("__text").to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
            [*batch.schema.names[:-1], "token_ids"])


def decoded(batches: Iterator[pa.RecordBatch], codec: Codec) -> Iterator[pa.RecordBatch]:
    """Batches with one more column, the bytes that ``token_ids`` stand for."""
    for batch in batches:
        texts = [codec.decode(v.values.to_pylist() if v.is_valid else []) for v in batch.column("token_ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         [*batch.schema.names, "decoded"])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document and its ``token_ids``; none for null and empty texts."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = documents.select(*keep, F.expr("cast(null as array<int>)").alias("token_ids")).schema
    return documents.select(*keep, F.col("text").alias("__text")).mapInArrow(
        lambda batches: encoded(batches, Codec(shared.value)), schema)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All columns of ``tokens`` with ``decoded``, the bytes that its ``token_ids`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    rows = tokens.drop("decoded")
    return rows.mapInArrow(lambda batches: decoded(batches, Codec(shared.value)),
                           rows.select("*", F.lit(b"").alias("decoded")).schema)


def round_trip(documents: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """``decode_ids`` of ``encode_texts``, in one pass: each task needs one Python process, not two."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    kept = documents.select(*(c for c in keep if c != "decoded"), F.col("text").alias("__text"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        yield from decoded(encoded(batches, codec), codec)

    schema = kept.drop("__text").select("*", F.expr("cast(null as array<int>)").alias("token_ids"),
                                        F.lit(b"").alias("decoded")).schema
    return kept.mapInArrow(both, schema)


def tokenize_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens has each document, and does it survive the round trip?

    Digests of the token ids and of the decoded bytes stand for both. The
    vocabulary file defaults to the multilingual ranks in TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip(documents, ranks, ["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
