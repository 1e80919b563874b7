"""Spelling variants: words that differ by one letter from a far more frequent one.

A word's one-letter neighbours are looked up in a bit-sliced position index. For every
position and letter it holds a bitset over the vocabulary: bit v is set where word v
has that letter there. Walking along a word, a few bitwise operations keep the set of
all words that agree so far, and the sets that agree but for one replaced, inserted or
deleted letter, whose positions are shifted by one. Sixty-four words are
compared at once, and all words of a part walk together.

Words one letter apart share their first half or the rest, whichever the letter isn't
in. So the vocabulary is dealt out by halves, and each part has an index of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import by_bytes
from lodestar.session import shared_dir

# Letters are A-Z, a-z and U+00C0 to U+00FF, all of which Latin-1 writes as one byte.
# Everything else separates words; only A-Z are lower-cased.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
PART_WORDS = 1024  # of the vocabulary that one index covers
REMEMBERED = 300_000  # words that a task counts before it hands them on


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text, in order, in lower case and Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` that are long and frequent enough; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in by_bytes(batches):
            for text in batch.column(0).to_pylist():
                seen.update(letter_runs(text))
            if len(seen) > REMEMBERED:
                yield rows()
                seen.clear()
        yield rows()

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def position_bitsets(codes: np.ndarray, letters: int) -> np.ndarray:
    """For one position: by letter, a bitset of the words that have it there."""
    has = codes[None, :] == np.arange(letters, dtype=codes.dtype)[:, None]
    return np.packbits(has, axis=1, bitorder="little").view(np.uint64)


def neighbours(asked: np.ndarray, index: np.ndarray, shorter: int, by_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``index``) one letter apart whose shorter word has ``shorter`` letters.

    Both are matrices of letter codes with ``shorter + 1`` columns, 0 after a word's end; those of
    ``asked`` are equally long. Only pairs that agree in their first half are returned, or,
    without ``by_start``, only those that don't.
    """
    words, width = len(index), shorter + 1
    index = np.pad(index, ((0, -words % 64), (0, 0)))
    length = shorter if (asked[:, shorter] == 0).all() else width
    letters = int(max(asked.max(), index.max())) + 1
    none = np.zeros((letters, len(index) // 64), np.uint64)
    before, here = none, position_bitsets(index[:, 0], letters)
    long = position_bitsets((index[:, shorter] != 0).astype(index.dtype), 2)
    real = np.packbits(np.arange(len(index)) < words, bitorder="little").view(np.uint64)

    same = np.broadcast_to(real, (len(asked), len(real)))
    replaced = deleted = np.zeros_like(same)
    inserted = same
    for at in range(length):
        after = position_bitsets(index[:, at + 1], letters) if at + 1 < width else none
        letter = asked[:, at]
        agrees = here[letter]
        if length == shorter:
            replaced = (replaced & agrees) | (same & ~agrees)
            inserted = inserted & after[letter]
        else:
            deleted = (deleted & before[letter]) | same
        same = same & agrees
        if length == shorter:
            inserted = inserted | same
        if at + 1 == shorter // 2:
            start = same
        before, here = here, after
    found = (replaced & long[0]) | (inserted & long[1]) if length == shorter else deleted & long[0]
    found = found & (start if by_start else ~start)
    row, block = np.nonzero(found)
    bits = np.unpackbits(found[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, bit = np.nonzero(bits)
    return row[hit], block[hit] * 64 + bit


def search_part(part: pd.DataFrame) -> pd.DataFrame:
    """For every word of a part that has neighbours there: how many, and the most frequent one."""
    part = part.sort_values("word")  # so that of equally frequent words the first in order comes first
    shorter, by_start = int(part["shorter"].iloc[0]), bool(part["by_start"].iloc[0])
    letters = np.array([w.encode("latin-1") for w in part["word"]], f"S{shorter + 1}").view(np.uint8)
    used, codes = np.unique(np.append(letters, np.uint8(0)), return_inverse=True)
    codes = codes[:-1].astype(np.uint8).reshape(len(part), -1)
    indexed = np.flatnonzero(part["indexed"])
    words, n = part["word"].to_numpy()[indexed], part["n"].to_numpy()[indexed]
    out = []
    for is_long in (False, True):
        rows = np.flatnonzero((codes[:, shorter] != 0) == is_long)
        for start in range(0, len(rows), PART_WORDS):
            asked = rows[start:start + PART_WORDS]
            query, near = neighbours(codes[asked], codes[indexed], shorter, by_start)
            order = np.lexsort((near, -n[near], query))
            query, near = query[order], near[order]
            first = np.flatnonzero(np.diff(query, prepend=-1))
            out.append(pd.DataFrame({
                "word": part["word"].to_numpy()[asked[query[first]]],
                "n_near": np.diff(np.append(first, len(query))), "best": words[near[first]], "best_n": n[near[first]]}))
    return pd.concat(out)


def nearest_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best`` and ``best_n`` of all ``words`` that have neighbours, from ``word`` and ``n``.

    A part's words meet in one task. Where many share a half, their part is split: each of its
    blocks indexes some of the words, and all of the part's words are looked up in each.
    """
    length = F.length("word")
    halves = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("shorter")).select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_start"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    keyed = halves.withColumn("half", F.xxhash64(F.when(F.col("by_start"), F.substring("word", F.lit(1), half))
                                                 .otherwise(F.right("word", F.col("shorter") - half))))
    kinds = keyed.groupBy("shorter", "by_start").agg(F.ceil(F.count("*") / PART_WORDS).alias("parts"))
    dealt = keyed.join(kinds, ["shorter", "by_start"]).withColumn("part", F.pmod("half", "parts"))
    part = ["shorter", "by_start", "part"]
    sizes = dealt.groupBy(*part).agg(F.ceil(F.count("*") / (4 * PART_WORDS)).alias("blocks"), F.count("*").alias("size"))
    placed = (dealt.join(sizes.where("size > 1"), part)
              .select("word", "n", *part, F.pmod(F.xxhash64("word"), "blocks").alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
              .withColumn("indexed", F.col("own") == F.col("block")))
    found = placed.groupBy(*part, "block").applyInPandas(search_part, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct(-F.col("best_n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.best").alias("best"), (-F.col("b.col1")).alias("best_n"))


def variant_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, from ``word`` and ``form``.

    Each pass doubles how far a word looks ahead. Chains are short, since every form is
    many times as frequent as the word before it.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = ahead.join(further, "root", "left").select("word", "root", "next").checkpoint()
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return ahead


def group_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``text`` with the word that it is probably a misspelling of.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words one letter away) and
    ``form_n``. A word's ``form`` is the most frequent word one letter away, the first in code-point order
    of equals, if it is at least ``ratio`` times as frequent; else null. ``root`` is reached by following forms,
    and is the word itself where there is none. Words are runs of Latin letters of at least ``min_length``
    letters that occur ``min_count`` times; texts that are null or have none add nothing, and an
    empty table gives an empty result. Repeated rows all count, and other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    words = count_words(documents, min_length, min_count).checkpoint()
    usual = F.col("best_n") >= ratio * F.col("n")
    found = words.join(nearest_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("form"),
        F.when(usual, F.col("best_n")).alias("form_n")).checkpoint()
    roots = variant_roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
