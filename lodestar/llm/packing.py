"""Packing documents into training sequences of a fixed number of tokens, with little padding.

Piece lengths fall into reciprocal-capacity classes: class k holds the pieces of which k,
but not k + 1, fit into a sequence. A sequence of class k takes exactly k of them, so a
task fills its sequences without looking at any other. A document is cut where its class
would leave more than SLACK of a sequence empty: the cut-off part fills its class exactly.

What is left in a task's unfinished sequences, about 32 at most, goes to a few further
tasks. There, classes are filled again and the last pieces follow each other, cut at
the ends of sequences.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.words import by_bytes
from lodestar.session import shared_dir

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 2048
END = 1  # the id that ends a document
SLACK = 0.02
CLASSES = 32  # shorter pieces than the last class has follow each other
MERGED_TASKS = 32  # whose unfinished sequences meet in one task
REMEMBERED = 1_000_000  # words whose tokens a process keeps


# Byte-level vocabularies write a byte as a visible character: its own in Latin-1, or the next free one from U+0100.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {byte: 0x100 + k for k, byte in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
STOPS = string.punctuation.encode()


class WordTokens(dict):
    """Token ids of words, as little-endian bytes of 32-bit numbers.

    The tokenizer drops white space and never joins tokens across it, so that a text's ids are those of
    its words, and a word is only tokenized once. Nor does it join a run of letters with signs behind it.
    Words of Latin letters need no other preparation than lower case.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # special tokens' names in a text are plain text
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        lower = word.lower()
        letters = lower.rstrip(STOPS)
        text = letters.decode()
        if not text.isalpha() or max(text) > "\xff":
            ids = [*self.tokenizer.encode(word.decode(), add_special_tokens=False).ids]
        elif len(letters) < len(word):
            value = self[word] = self[letters] + self[lower[len(letters):]]
            return value
        elif lower != word:
            value = self[word] = self[lower]
            return value
        else:
            piece = text.lower().encode().decode("latin-1").translate(BYTE_CHARS)
            ids = [token.id for token in self.model.tokenize(piece)]
        value = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return value

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@functools.cache
def word_tokens(vocabulary: str) -> WordTokens:
    """One for each process, which runs many tasks."""
    return WordTokens(vocabulary)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at:])


def cut_document(document: Piece, capacity: int) -> Iterator[Piece]:
    """Pieces that fill a sequence of their class, but for the slack; short ends stay whole."""
    tokens = document.doc_tokens
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fit = capacity // rest
        whole = fit >= CLASSES or fit * rest >= (1 - SLACK) * capacity
        lengths.append(rest if whole else capacity // (fit + 1))
        rest -= lengths[-1]
    at = 0
    for length in lengths:
        yield document._replace(start=at, ids=document.ids[4 * at:4 * (at + length)])
        at += length


class Packer:
    """Fills sequences of each class; ``done`` collects finished ones, lists of pieces."""

    def __init__(self, capacity: int):
        self.capacity, self.done = capacity, []
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.space = capacity  # in the open sequence of short pieces

    def add(self, piece: Piece) -> None:
        fit = self.capacity // piece.length
        if fit >= CLASSES:
            self.follow(piece)
            return
        self.open[fit].append(piece)
        if len(self.open[fit]) == fit:
            self.done.append(self.open.pop(fit))

    def follow(self, piece: Piece) -> None:
        """Put a piece behind the last one, cut where the sequence ends."""
        while piece.length >= self.space:
            head, piece = piece.cut(self.space)
            self.done.append([*self.open.pop(0, []), head])
            self.space = self.capacity
        if piece.length:
            self.open[0].append(piece)
            self.space -= piece.length

    def close(self) -> None:
        """Finish all open sequences; at most the last one isn't full."""
        for fit in sorted(self.open.keys() - {0}):
            for piece in self.open.pop(fit):
                self.follow(piece)
        if 0 in self.open:
            self.done.append(self.open.pop(0))
            self.space = self.capacity


PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def packed_rows(sequences: list[list[Piece]], first_id: int | None, keep_ids: bool) -> pa.RecordBatch:
    """A row for every piece; numbers go up by 2 from ``first_id``, or are null for unfinished sequences."""
    rows = []
    for k, pieces in enumerate(sequences):
        offset = 0
        for piece in pieces:
            rows.append((piece.doc_id, piece.start, piece.length, zlib.crc32(piece.ids), piece.doc_tokens,
                         None if first_id is None else first_id + 2 * k, offset, piece.ids if keep_ids else None))
            offset += piece.length
    columns = zip(*rows) if rows else [[]] * len(PACKED)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED)], schema=PACKED)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the text of a tokenizer file. A document is its ids and an end id, so null and empty texts
    have one token. Returns a row for each piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place there) and, with ``keep_ids``, ``ids`` as
    little-endian 32-bit numbers. Repeated rows and rows without an id are documents of their own; other columns are
    ignored, and an empty table has no pieces.
    """
    shared_dir(documents.sparkSession)
    words = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kind = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, packer, number = word_tokens(words.value), Packer(capacity), TaskContext.get().partitionId() << 34
        for batch in by_bytes(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = codec.encode(text) + END.to_bytes(4, "little")
                for piece in cut_document(Piece(doc_id, 0, len(ids) // 4, ids), capacity):
                    packer.add(piece)
            yield packed_rows(packer.done, number, keep_ids)
            number += 2 * len(packer.done)
            packer.done = []
        yield packed_rows(list(packer.open.values()), None, True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(capacity), (TaskContext.get().partitionId() << 34) + 1
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(Piece(row["doc_id"], row["start"], row["doc_tokens"], row["ids"]))
            yield packed_rows(packer.done, number, keep_ids)
            number += 2 * len(packer.done)
            packer.done = []
        packer.close()
        yield packed_rows(packer.done, number, keep_ids)

    packed = (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(fill, kind)
              .withColumn("task", F.spark_partition_id()).checkpoint())
    open_pieces = packed.where("sequence_id is null").repartition(F.floor(F.col("task") / MERGED_TASKS)).drop("task")
    rest = open_pieces.sortWithinPartitions("doc_id", "start", "ids").mapInArrow(finish, kind)
    out = packed.where("sequence_id is not null").drop("task").unionByName(rest)
    return out if keep_ids else out.drop("ids")


def pack_table(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Which part of which document goes where in the training sequences? All documents, packed.

    The tokenizer file defaults to the word-end vocabulary in TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), file.read(), keep_ids=False)
