"""Language of a text by unigram pieces, summed over all ways to cut its words.

Every language has its own probabilities for the pieces of one public
vocabulary. A forward pass over a word's bytes adds up the probabilities of all
its segmentations, so no single segmentation has to be chosen.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.bpe import VOCABULARY, read_ranks
from lodestar.llm.words import by_bytes, key_remainder

WORD_BYTES = 32  # longer words are rare, and scored one by one
UNKNOWN = "und"
FOREIGN = 0.02  # share of words that a text may borrow from any language

# ASCII characters that aren't letters separate words.
_BREAKS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_words(text: str) -> list[bytes]:
    """The lower-case words of a text, without ASCII digits and signs."""
    return text.lower().encode("utf-8", "replace").translate(_BREAKS).split()


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Pieces:
    """All pieces of a vocabulary that a word can hold, lower-cased, and all single bytes.

    ``numbers`` are their sorted hashes, whose places number the pieces; ``place`` finds a piece by its bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pieces = {p.strip().lower() for p in ranks} | {bytes([b]) for b in range(1, 256)}
        known = sorted((self.number(p), p) for p in pieces if p and p == p.translate(_BREAKS) or len(p) == 1)
        self.numbers = np.array([n for n, _ in known], np.uint64)
        self.place = {p: k for k, (_, p) in enumerate(known)}
        self.longest = max(map(len, self.place))

    def __len__(self) -> int:
        return len(self.place)

    @staticmethod
    def number(piece: bytes) -> int:
        total = 0
        for byte in piece:
            total = (total * int(_BASE) + byte) % 2**64
        return total


def piece_edges(words: list[bytes], vocabulary: Pieces) -> tuple[np.ndarray, list[tuple]]:
    """Word sizes, and for each end and length the words that have a piece there, and which.

    A piece's hash grows byte by byte from its end, for all words at once.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = max(int(sizes.max(initial=0)), 1)
    chars = np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width).astype(np.uint64)
    edges, numbers = [], vocabulary.numbers
    for end in range(1, int(sizes.max(initial=0)) + 1):
        rows = np.flatnonzero(sizes >= end)
        number, power = np.zeros(len(rows), np.uint64), np.ones(1, np.uint64)
        for length in range(1, min(end, vocabulary.longest) + 1):
            number += chars[rows, end - length] * power
            power = power * _BASE
            piece = np.minimum(np.searchsorted(numbers, number), len(numbers) - 1)
            known = numbers[piece] == number
            edges.append((end, end - length, rows[known], piece[known]))
    return sizes, edges


def forward(sizes: np.ndarray, edges: list[tuple], pieces: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each position, by word and language."""
    reach = np.zeros((int(sizes.max(initial=0)) + 1, len(sizes), pieces.shape[1]))
    reach[0] = 1
    for end, start, rows, piece in edges:
        reach[end, rows] += reach[start, rows] * pieces[piece]
    return reach


def log_long_word(word: bytes, vocabulary: Pieces, pieces: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations of a word of any length, by language.

    Only the sums up to the last few positions are kept, scaled so that they neither vanish nor overflow.
    """
    scale, reach = np.zeros(pieces.shape[1]), [np.ones(pieces.shape[1])]
    for end in range(1, len(word) + 1):
        total = np.zeros(pieces.shape[1])
        for length in range(1, min(end, vocabulary.longest) + 1):
            piece = vocabulary.place.get(word[end - length:end])
            if piece is not None:
                total += reach[-length] * pieces[piece]
        reach = [*reach[1 - vocabulary.longest:], total] if vocabulary.longest > 1 else [total]
        if end % 16 == 0:
            scale += np.log(total)
            reach = [r / total for r in reach]
    return scale + np.log(reach[-1])


@dataclass
class LanguageModel:
    """Languages with the log of their prior and their piece probabilities."""

    languages: list[str]
    prior: np.ndarray
    vocabulary: Pieces
    pieces: np.ndarray

    def log_words(self, words: list[bytes], step: int = 20_000) -> np.ndarray:
        """Log probability of each word in each language."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = sum(len(w) <= WORD_BYTES for w in words)
        logs = np.zeros((len(words), len(self.languages)))
        for at in range(0, short, step):
            part = order[at:min(at + step, short)]
            sizes, edges = piece_edges([words[i] for i in part], self.vocabulary)
            logs[part] = np.log(forward(sizes, edges, self.pieces)[sizes, np.arange(len(part))])
        for i in order[short:]:
            logs[i] = log_long_word(words[i], self.vocabulary, self.pieces)
        if not len(words):
            return logs
        most = logs.max(axis=1, keepdims=True)
        chance = np.exp(logs - most)
        return most + np.log((1 - FOREIGN) * chance + FOREIGN * chance.mean(axis=1, keepdims=True))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; UNKNOWN and 0 without letters."""
        index: dict[bytes, int] = {}
        found = [np.fromiter((index.setdefault(w, len(index)) for w in letter_words(text)), np.int64)
                 if text and has_letter(text) else None for text in texts]
        logs = self.log_words(list(index)) if self.languages else None
        names, scores = [], []
        for ids in found:
            if ids is None or logs is None:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.prior + logs[ids].sum(axis=0)
            share = np.exp(total - total.max())
            names.append(self.languages[int(share.argmax())])
            scores.append(float(share.max() / share.sum()))
        return names, scores


def fit_pieces(counts: np.ndarray, words: list[bytes], vocabulary: Pieces, rounds: int = 4,
               step: int = 20_000) -> np.ndarray:
    """Piece probabilities by language that best explain word counts, by expectation maximisation."""
    pieces = np.full((len(vocabulary), counts.shape[1]), 1 / len(vocabulary))
    for _ in range(rounds):
        seen = np.full(pieces.shape, 0.01)
        for at in range(0, len(words), step):
            sizes, edges = piece_edges(words[at:at + step], vocabulary)
            before = forward(sizes, edges, pieces)
            after = np.zeros_like(before)
            own = sizes, np.arange(len(sizes))
            after[own] = counts[at:at + step] / before[own]
            for end, start, rows, piece in reversed(edges):
                share = after[end, rows] * pieces[piece]
                after[start, rows] += share
                share *= before[start, rows]
                for k in range(counts.shape[1]):
                    seen[:, k] += np.bincount(piece, share[:, k], len(vocabulary))
        pieces = seen / seen.sum(axis=0)
    return pieces


def fit_languages(documents: DataFrame, ranks: dict[bytes, int], rows: int = 300) -> LanguageModel:
    """Learn from the text and ``lang`` of at most ``rows`` documents of each language.

    Priors come from all the documents. Words of more than WORD_BYTES bytes are scored, but not learned from. Rows without a language or key are left out.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    share = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    vocabulary = Pieces(ranks)
    if not share:
        return LanguageModel([], np.zeros(0), vocabulary, np.zeros((len(vocabulary), 0)))
    # The lowest hashes are taken. Twice the share that is needed goes on to be sorted, whatever the language's size.
    highest = F.create_map(*(F.lit(v) for lang, n in share.items()
                             for v in (lang, min(2 * rows / n, 1.0) * 2.0**64 - 2.0**63)))
    low = known.where(F.xxhash64("doc_id").cast("double") <= F.element_at(highest, F.col("lang")))
    picked = (low.select("doc_id", "lang", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")).alias("__nth"))
        .where(F.col("__nth") <= rows).select("doc_id", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((lang, w) for lang, text in zip(*(c.to_pylist() for c in batch.columns))
                           for w in letter_words(text or "") if len(w) <= WORD_BYTES)
            yield pa.RecordBatch.from_pydict({"lang": [k[0] for k in seen], "word": [k[1] for k in seen],
                                              "n": list(seen.values())})

    table = (known.join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text")
             .mapInArrow(count, "lang string, word binary, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas().sort_values(["word", "lang"]))
    languages, words = sorted(share), sorted(set(map(bytes, table["word"])))
    column, row = {v: i for i, v in enumerate(languages)}, {v: i for i, v in enumerate(words)}
    counts = np.zeros((len(words), len(languages)))
    counts[[row[bytes(w)] for w in table["word"]], [column[v] for v in table["lang"]]] = table["n"]
    prior = np.log([share[v] / sum(share.values()) for v in languages])
    return LanguageModel(languages, prior, vocabulary, fit_pieces(counts, words, vocabulary))


def predict_languages(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "__text"):
            names, scores = shared.value.predict(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*keep, "lang_pred", "score"])

    schema = documents.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return documents.select(*keep, F.col("text").alias("__text")).mapInArrow(predict, schema)


def identify_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Which language is each document in? The model never sees the ``held_out`` quarter.

    The vocabulary file defaults to the multilingual ranks in TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(documents.where(key_remainder("doc_id", 4) != 2), ranks)
    return predict_languages(documents, model, ["doc_id"]).select(
        "doc_id", F.coalesce(key_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
